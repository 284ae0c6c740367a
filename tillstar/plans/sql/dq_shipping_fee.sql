WITH t AS (SELECT * FROM (VALUES (1, 1200), (2, 1500), (3, 1500), (4, 1800), (5, 1800), (6, 2400)) AS v(province_id, fee))
SELECT 'shipping_fee' AS rule, CAST(o.order_id AS VARCHAR) AS offending_key
FROM sales_order AS o
LEFT JOIN store AS s ON s.store_id = o.store_id
JOIN address AS a ON a.address_id = o.shipping_address_id
LEFT JOIN t ON t.province_id = a.province_id
WHERE NOT coalesce(o.shipping_address_id = s.address_id, FALSE)
  AND ((o.shipping_fee <> 0 AND (t.fee IS NULL OR o.shipping_fee <> t.fee)) OR (o.subtotal >= 45000 AND o.shipping_fee <> 0))
