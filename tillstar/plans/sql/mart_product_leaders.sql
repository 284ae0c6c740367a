-- needs: mart_sales_product
WITH m AS (
    SELECT product, sales_line_amount, units,
           max(sales_line_amount) OVER (PARTITION BY period) AS top_sales, max(units) OVER (PARTITION BY period) AS top_units
    FROM mart_sales_product WHERE period_type = 'month' AND channel = 'all' AND province = 'all'
)
SELECT product, count(*) AS months, count(*) FILTER (WHERE sales_line_amount = top_sales) AS months_top_sales,
       count(*) FILTER (WHERE units = top_units) AS months_top_units
FROM m GROUP BY product
