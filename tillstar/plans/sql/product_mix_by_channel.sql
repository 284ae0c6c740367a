-- needs: fact_sales_order_item, dim_product
WITH g AS (
    SELECT CASE f.channel_key WHEN 1 THEN 'ONLINE' WHEN 2 THEN 'OFFLINE' END AS channel, d.name AS product,
           sum(f.quantity) AS units, sum(f.sales_line_total) AS s
    FROM fact_sales_order_item AS f JOIN dim_product AS d ON d.product_key = f.product_key WHERE f.is_sale GROUP BY 1, 2
)
SELECT channel, product, units, ROUND_HALF(s * 10000, sum(s) OVER (PARTITION BY channel) * 100, 1) AS share_pct FROM g
