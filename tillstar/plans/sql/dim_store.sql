SELECT CAST(row_number() OVER (ORDER BY s.store_id) AS INTEGER) AS store_key, s.store_id, s.name, a.city,
       p.name AS province_name, TRUE AS is_physical
FROM store AS s
JOIN address AS a ON a.address_id = s.address_id
JOIN province AS p ON p.province_id = a.province_id
UNION ALL
SELECT -1, NULL, 'Online shop', NULL, NULL, FALSE
