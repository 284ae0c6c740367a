-- needs: fact_sales_order_item, dim_province, dim_product
WITH l AS (
    SELECT f.*, substr(CAST(f.order_date_key AS VARCHAR), 1, 4) || '-' || substr(CAST(f.order_date_key AS VARCHAR), 5, 2) AS ym,
           CASE f.channel_key WHEN 1 THEN 'ONLINE' WHEN 2 THEN 'OFFLINE' END AS channel, p.name AS province, d.name AS product
    FROM fact_sales_order_item AS f
    LEFT JOIN dim_province AS p ON p.province_key = f.province_key
    JOIN dim_product AS d ON d.product_key = f.product_key
    WHERE f.is_sale AND f.order_date_key BETWEEN 20240101 AND 20251031
),
per AS (
    SELECT 'total' AS period_type, 'all' AS period, * FROM l
    UNION ALL SELECT 'year', substr(ym, 1, 4), * FROM l
    UNION ALL SELECT 'month', ym, * FROM l
),
cells AS (
    SELECT period_type, period,
           CASE WHEN grouping(channel) = 1 THEN 'all' ELSE channel END AS channel,
           CASE WHEN grouping(province) = 1 THEN 'all' ELSE province END AS province,
           product, sum(quantity) AS units, sum(line_total) AS sales_line_amount
    FROM per GROUP BY period_type, period, product, CUBE (channel, province)
)
SELECT period_type, period, channel, province, product, units, sales_line_amount,
       CAST(rank() OVER (PARTITION BY period_type, period, channel, province ORDER BY sales_line_amount DESC) AS INTEGER) AS rank_in_period,
       ROUND_HALF(sales_line_amount * 100, sum(sales_line_amount) OVER (PARTITION BY period_type, period, channel, province) * 100, 4) AS share_of_period
FROM cells
