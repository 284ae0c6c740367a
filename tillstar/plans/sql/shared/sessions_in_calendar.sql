-- needs: fact_web_session
WITH s AS (
    SELECT f.*, substr(CAST(f.date_key AS VARCHAR), 1, 4) || '-' || substr(CAST(f.date_key AS VARCHAR), 5, 2) AS ym
    FROM fact_web_session AS f WHERE f.date_key BETWEEN 20240101 AND 20251031
)
SELECT 'total' AS period_type, 'all' AS period, * FROM s
UNION ALL SELECT 'year', substr(ym, 1, 4), * FROM s
UNION ALL SELECT 'month', ym, * FROM s
