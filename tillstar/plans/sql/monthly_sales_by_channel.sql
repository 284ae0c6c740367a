-- needs: fact_sales_order
SELECT substr(CAST(order_date_key AS VARCHAR), 1, 4) || '-' || substr(CAST(order_date_key AS VARCHAR), 5, 2) AS year_month,
       CASE channel_key WHEN 1 THEN 'ONLINE' WHEN 2 THEN 'OFFLINE' END AS channel,
       ROUND_HALF(sum(sales_amount) * 100, 100000000, 2) AS sales_m,
       count(*) FILTER (WHERE is_sale) AS sale_orders,
       ROUND_HALF(sum(sales_amount) * 100, count(*) FILTER (WHERE is_sale) * 100, 0) AS ticket
FROM fact_sales_order WHERE order_date_key BETWEEN 20240101 AND 20251031 GROUP BY 1, 2
