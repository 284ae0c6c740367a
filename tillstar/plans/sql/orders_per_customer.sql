-- needs: fact_sales_order
SELECT CAST(order_date_key // 10000 AS INTEGER) AS year, count(*) AS sale_orders, count(DISTINCT customer_key) AS buyers,
       count(*) / count(DISTINCT customer_key) AS orders_per_buyer
FROM fact_sales_order
WHERE is_sale AND customer_key <> -1 AND order_date_key BETWEEN 20240101 AND 20251031 AND (order_date_key // 100) % 100 BETWEEN 1 AND 9
GROUP BY 1
