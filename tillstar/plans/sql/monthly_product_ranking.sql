-- needs: fact_sales_order_item, dim_product
WITH g AS (
    SELECT substr(CAST(f.order_date_key AS VARCHAR), 1, 4) || '-' || substr(CAST(f.order_date_key AS VARCHAR), 5, 2) AS year_month,
           d.name AS product, sum(f.quantity) AS units, sum(f.line_total) AS s
    FROM fact_sales_order_item AS f JOIN dim_product AS d ON d.product_key = f.product_key
    WHERE f.is_sale AND f.order_date_key BETWEEN 20240101 AND 20251031 GROUP BY 1, 2
)
SELECT year_month, CAST(rank() OVER (PARTITION BY year_month ORDER BY s DESC) AS INTEGER) AS rank, product, units,
       ROUND_HALF(s * 100, 100000000, 2) AS sales_m, ROUND_HALF(s * 10000, sum(s) OVER (PARTITION BY year_month) * 100, 1) AS share_pct
FROM g
