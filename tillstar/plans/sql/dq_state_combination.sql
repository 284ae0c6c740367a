WITH fp AS (SELECT order_id, arg_min(status, payment_id) AS pay FROM payment GROUP BY order_id),
fs AS (SELECT order_id, arg_min(status, shipment_id) AS ship FROM shipment GROUP BY order_id),
valid AS (SELECT * FROM (VALUES ('CREATED', 'PENDING', NULL), ('CANCELLED', 'FAILED', NULL), ('CANCELLED', 'REFUNDED', 'CANCELLED'),
                                ('PAID', 'PAID', 'READY'), ('PAID', 'PAID', 'SHIPPED'), ('FULFILLED', 'PAID', 'DELIVERED'),
                                ('FULFILLED', 'PAID', NULL), ('REFUNDED', 'REFUNDED', 'DELIVERED'), ('REFUNDED', 'REFUNDED', NULL)) AS v(o, p, s))
SELECT 'state_combination' AS rule, CAST(o.order_id AS VARCHAR) AS offending_key
FROM sales_order AS o JOIN fp ON fp.order_id = o.order_id LEFT JOIN fs ON fs.order_id = o.order_id
WHERE NOT EXISTS (SELECT 1 FROM valid AS v WHERE v.o = o.status AND v.p = fp.pay AND v.s IS NOT DISTINCT FROM fs.ship)
UNION ALL
SELECT 'paid_online_ships', CAST(o.order_id AS VARCHAR) FROM sales_order AS o
WHERE o.channel_id = 1 AND o.status IN ('PAID', 'FULFILLED', 'REFUNDED') AND NOT EXISTS (SELECT 1 FROM shipment AS s WHERE s.order_id = o.order_id)
