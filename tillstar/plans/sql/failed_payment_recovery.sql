-- needs: orders_latest_state
WITH online AS (SELECT * FROM orders_latest_state WHERE channel_id = 1),
failed AS (
    SELECT order_id, arg_min(coalesce(method, ''), payment_id) FILTER (status = 'FAILED') AS method, count(*) FILTER (status IN ('PAID', 'REFUNDED')) AS paid
    FROM payment GROUP BY order_id HAVING count(*) FILTER (status = 'FAILED') > 0
),
judged AS (
    SELECT f.method, o.total_amount, f.paid,
           (SELECT count(*) FROM online n WHERE n.customer_id = o.customer_id AND (n.order_date, n.order_id) > (o.order_date, o.order_id)
            AND n.order_date <= o.order_date + INTERVAL 7 DAY) AS later,
           (SELECT count(*) FROM online n WHERE n.customer_id = o.customer_id AND (n.order_date, n.order_id) > (o.order_date, o.order_id)
            AND n.order_date <= o.order_date + INTERVAL 7 DAY AND n.status IN ('PAID', 'FULFILLED')) AS kept
    FROM online o JOIN failed f USING (order_id)
)
SELECT nullif(method, '') AS payment_method, CASE WHEN paid > 0 THEN 'retried' WHEN kept > 0 THEN 'reordered' WHEN later > 0 THEN 'repeated' ELSE 'lost' END AS outcome,
       count(*) AS orders, sum(total_amount) AS total_amount
FROM judged GROUP BY ALL
