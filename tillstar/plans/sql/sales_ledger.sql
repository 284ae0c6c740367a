-- needs: orders_latest_state
WITH sold AS (SELECT order_id, min(paid_at) AS moment FROM payment GROUP BY order_id HAVING min(paid_at) IS NOT NULL),
undone AS (SELECT order_id, min(occurred_at) AS moment FROM order_event WHERE event_type IN ('CANCELLED', 'REFUNDED') GROUP BY order_id),
posted AS (
    SELECT o.*, s.moment, 1 AS sale FROM orders_latest_state o JOIN sold s USING (order_id)
    UNION ALL
    SELECT o.*, greatest(s.moment, coalesce(u.moment, TIMESTAMP '2025-09-30 23:59:59')), 0
    FROM orders_latest_state o JOIN sold s USING (order_id) LEFT JOIN undone u USING (order_id)
    WHERE o.status IN ('CANCELLED', 'REFUNDED') OR u.order_id IS NOT NULL
)
SELECT strftime(moment, '%Y-%m') AS month, channel_id, sum(sale) AS sale_orders, sum(total_amount * sale) AS sales_amount,
       sum(1 - sale) AS reversed_orders, sum(total_amount * (1 - sale)) AS reversed_amount, sum(tax_amount * (2 * sale - 1)) AS tax_due
FROM posted GROUP BY ALL
