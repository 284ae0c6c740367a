-- needs: orders_latest_state
WITH b AS (
  SELECT customer_id, date_diff('day', max(order_date)::DATE, DATE '2025-09-30') AS recency_days, count(*) AS sale_orders, sum(total_amount) AS sales_amount
  FROM orders_latest_state WHERE status IN ('PAID', 'FULFILLED') AND customer_id IN (SELECT customer_id FROM shopper) GROUP BY customer_id)
SELECT customer_id, recency_days, sale_orders, sales_amount,
  1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
  1 + 5 * (rank() OVER (ORDER BY sale_orders) - 1) // count(*) OVER () AS frequency_score,
  1 + 5 * (rank() OVER (ORDER BY sales_amount) - 1) // count(*) OVER () AS sales_score
FROM b
