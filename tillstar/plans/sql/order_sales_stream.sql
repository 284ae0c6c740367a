-- needs: orders_latest_state
SELECT CAST(order_date AS DATE) AS day, channel_id, count(*) AS orders,
       count(*) FILTER (WHERE status IN ('PAID', 'FULFILLED')) AS sale_orders,
       CAST(coalesce(sum(total_amount) FILTER (WHERE status IN ('PAID', 'FULFILLED')), 0) AS DECIMAL(22,2)) AS sales_amount
FROM orders_latest_state GROUP BY 1, 2
