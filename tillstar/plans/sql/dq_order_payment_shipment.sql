SELECT 'one_payment' AS rule, CAST(o.order_id AS VARCHAR) AS offending_key
FROM (SELECT DISTINCT order_id FROM sales_order) AS o
WHERE (SELECT count(*) FROM payment AS p WHERE p.order_id = o.order_id) <> 1
UNION ALL
SELECT 'max_one_shipment', CAST(order_id AS VARCHAR) FROM shipment GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'payment_amount', CAST(p.payment_id AS VARCHAR) FROM payment AS p
WHERE EXISTS (SELECT 1 FROM sales_order AS o WHERE o.order_id = p.order_id AND o.total_amount <> p.amount)
