-- needs: fact_sales_order
SELECT CAST(order_date_key // 10000 AS INTEGER) AS year, ROUND_HALF(sum(sales_amount) * 100, 100000000, 1) AS sales_m, count(*) AS sale_orders,
       count(DISTINCT customer_key) FILTER (WHERE customer_key <> -1) AS buyers,
       ROUND_HALF(sum(sales_amount) * 100, count(*) * 100000, 2) AS ticket_k
FROM fact_sales_order
WHERE is_sale AND order_date_key BETWEEN 20240101 AND 20251031 AND (order_date_key // 100) % 100 BETWEEN 1 AND 9 GROUP BY 1
