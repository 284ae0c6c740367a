-- needs: fact_sales_order
WITH m AS (
    SELECT DISTINCT substr(CAST(order_date_key AS VARCHAR), 1, 4) || '-' || substr(CAST(order_date_key AS VARCHAR), 5, 2) AS period
    FROM fact_sales_order WHERE order_date_key BETWEEN 20240101 AND 20251031
),
ab AS (SELECT ['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec'] AS a),
y AS (SELECT substr(period, 1, 4) AS period, min(period) AS f, max(period) AS l, count(*) AS n FROM m GROUP BY 1),
rows AS (
    SELECT 'all' AS period, 'total' AS period_type, 'Whole period' AS period_label, CAST(NULL AS DATE) AS period_start, 0 AS o FROM (SELECT 1)
    UNION ALL
    SELECT period, 'year', CASE WHEN n >= 12 THEN period ELSE period || ' (' || ab.a[CAST(substr(f, 6, 2) AS INTEGER)] || '–' || ab.a[CAST(substr(l, 6, 2) AS INTEGER)] || ')' END,
           CAST(f || '-01' AS DATE), 1 FROM y, ab
    UNION ALL
    SELECT period, 'month', ab.a[CAST(substr(period, 6, 2) AS INTEGER)] || ' ' || substr(period, 1, 4), CAST(period || '-01' AS DATE), 2 FROM m, ab
)
SELECT period, period_type, period_label, period_start, CAST(row_number() OVER (ORDER BY o, period) AS INTEGER) AS sort_order FROM rows
