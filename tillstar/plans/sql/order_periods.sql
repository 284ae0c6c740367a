-- needs: fact_sales_order, dim_province
WITH o AS (
    SELECT f.*, substr(CAST(f.order_date_key AS VARCHAR), 1, 4) || '-' || substr(CAST(f.order_date_key AS VARCHAR), 5, 2) AS ym,
           CASE f.channel_key WHEN 1 THEN 'ONLINE' WHEN 2 THEN 'OFFLINE' END AS channel, p.name AS province
    FROM fact_sales_order AS f LEFT JOIN dim_province AS p ON p.province_key = f.province_key
)
SELECT period_type, period, channel, province, order_id, order_status_key, is_sale, total_amount, sales_amount, sale_count
FROM (
    SELECT 'total' AS period_type, 'all' AS period, * FROM o
    UNION ALL SELECT 'year', substr(ym, 1, 4), * FROM o
    UNION ALL SELECT 'month', ym, * FROM o
)
