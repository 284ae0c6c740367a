SELECT 'after_cutoff:shopper.created_at' AS rule, CAST(customer_id AS VARCHAR) AS offending_key FROM shopper WHERE created_at > TIMESTAMP '2025-09-30 23:59:59'
UNION ALL SELECT 'after_cutoff:address.created_at', CAST(address_id AS VARCHAR) FROM address WHERE created_at > TIMESTAMP '2025-09-30 23:59:59'
UNION ALL SELECT 'after_cutoff:sales_order.order_date', CAST(order_id AS VARCHAR) FROM sales_order WHERE order_date > TIMESTAMP '2025-09-30 23:59:59'
UNION ALL SELECT 'after_cutoff:payment.paid_at', CAST(payment_id AS VARCHAR) FROM payment WHERE paid_at > TIMESTAMP '2025-09-30 23:59:59'
UNION ALL SELECT 'after_cutoff:shipment.shipped_at', CAST(shipment_id AS VARCHAR) FROM shipment WHERE shipped_at > TIMESTAMP '2025-09-30 23:59:59'
UNION ALL SELECT 'after_cutoff:shipment.delivered_at', CAST(shipment_id AS VARCHAR) FROM shipment WHERE delivered_at > TIMESTAMP '2025-09-30 23:59:59'
UNION ALL SELECT 'after_cutoff:web_session.started_at', CAST(session_id AS VARCHAR) FROM web_session WHERE started_at > TIMESTAMP '2025-09-30 23:59:59'
UNION ALL SELECT 'after_cutoff:web_session.ended_at', CAST(session_id AS VARCHAR) FROM web_session WHERE ended_at > TIMESTAMP '2025-09-30 23:59:59'
UNION ALL SELECT 'after_cutoff:nps_response.responded_at', CAST(nps_id AS VARCHAR) FROM nps_response WHERE responded_at > TIMESTAMP '2025-09-30 23:59:59'
UNION ALL SELECT 'order_in_period', CAST(order_id AS VARCHAR) FROM sales_order WHERE order_date NOT BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2025-09-30 23:59:59'
UNION ALL SELECT 'order_after_signup', CAST(o.order_id AS VARCHAR) FROM sales_order AS o JOIN shopper AS c ON c.customer_id = o.customer_id WHERE o.order_date < c.created_at
UNION ALL SELECT 'address_before_order', CAST(o.order_id AS VARCHAR) FROM sales_order AS o JOIN address AS a ON a.address_id = o.billing_address_id WHERE a.created_at > o.order_date
UNION ALL SELECT 'address_before_order', CAST(o.order_id AS VARCHAR) FROM sales_order AS o JOIN address AS a ON a.address_id = o.shipping_address_id WHERE a.created_at > o.order_date
UNION ALL SELECT 'session_after_signup', CAST(w.session_id AS VARCHAR) FROM web_session AS w JOIN shopper AS c ON c.customer_id = w.customer_id WHERE w.started_at < c.created_at
UNION ALL SELECT 'session_order', CAST(session_id AS VARCHAR) FROM web_session WHERE ended_at < started_at
