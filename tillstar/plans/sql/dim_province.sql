SELECT CAST(row_number() OVER (ORDER BY province_id) AS INTEGER) AS province_key, province_id, name, code,
       CASE code WHEN 'TAL' THEN 'XA-T' WHEN 'LLV' THEN 'XA-L' WHEN 'CSE' THEN 'XA-C'
                 WHEN 'MAR' THEN 'XA-M' WHEN 'BÑA' THEN 'XA-N' END AS iso_code,
       'Argentina' AS country_name
FROM province
UNION ALL
SELECT -1, -1, 'Unknown', NULL, NULL, 'Argentina'
