SELECT 'store_channel' AS rule, CAST(order_id AS VARCHAR) AS offending_key FROM sales_order WHERE (channel_id = 1) <> (store_id IS NULL)
UNION ALL
SELECT 'carry_out', CAST(o.order_id AS VARCHAR) FROM sales_order AS o JOIN store AS s ON s.store_id = o.store_id
WHERE o.shipping_address_id = s.address_id AND (o.shipping_fee <> 0 OR EXISTS (SELECT 1 FROM shipment AS sh WHERE sh.order_id = o.order_id))
UNION ALL
SELECT 'online_not_to_store', CAST(o.order_id AS VARCHAR) FROM sales_order AS o
WHERE o.channel_id = 1 AND o.shipping_address_id IN (SELECT address_id FROM store WHERE address_id IS NOT NULL)
UNION ALL
SELECT 'method_by_channel', CAST(p.payment_id AS VARCHAR) FROM payment AS p JOIN sales_order AS o ON o.order_id = p.order_id
WHERE coalesce(CASE WHEN o.channel_id = 1 THEN p.method NOT IN ('CARD', 'GATEWAY')
                    WHEN o.channel_id = 2 THEN p.method NOT IN ('CASH', 'CARD', 'TRANSFER') ELSE TRUE END, TRUE)
