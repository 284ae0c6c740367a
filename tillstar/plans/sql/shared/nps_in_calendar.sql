-- needs: fact_nps_response
WITH n AS (
    SELECT f.*, substr(CAST(f.date_key AS VARCHAR), 1, 4) || '-' || substr(CAST(f.date_key AS VARCHAR), 5, 2) AS ym,
           CASE f.channel_key WHEN 1 THEN 'ONLINE' WHEN 2 THEN 'OFFLINE' END AS channel
    FROM fact_nps_response AS f WHERE f.date_key BETWEEN 20240101 AND 20251031
)
SELECT 'total' AS period_type, 'all' AS period, * FROM n
UNION ALL SELECT 'year', substr(ym, 1, 4), * FROM n
UNION ALL SELECT 'month', ym, * FROM n
