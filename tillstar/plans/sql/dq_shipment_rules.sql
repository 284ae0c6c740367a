WITH fp AS (SELECT order_id, arg_min_null(paid_at, payment_id) AS paid_at FROM payment GROUP BY order_id)
SELECT 'shipment_fields' AS rule, CAST(s.shipment_id AS VARCHAR) AS offending_key
FROM shipment AS s LEFT JOIN fp ON fp.order_id = s.order_id
WHERE NOT coalesce(CASE WHEN s.status IN ('READY', 'CANCELLED') THEN s.shipped_at IS NULL AND s.delivered_at IS NULL
                        WHEN s.status = 'SHIPPED' THEN s.shipped_at IS NOT NULL AND s.delivered_at IS NULL
                        WHEN s.status = 'DELIVERED' THEN s.shipped_at IS NOT NULL AND s.delivered_at IS NOT NULL
                        ELSE FALSE END, FALSE)
   OR (coalesce(s.tracking_number, '') <> '') <> (s.shipped_at IS NOT NULL)
   OR coalesce(s.shipped_at < fp.paid_at, FALSE)
   OR coalesce(s.delivered_at <= s.shipped_at, FALSE)
