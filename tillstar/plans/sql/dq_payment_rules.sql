SELECT 'payment_fields' AS rule, CAST(payment_id AS VARCHAR) AS offending_key FROM payment
WHERE (paid_at IS NOT NULL) <> (status IN ('PAID', 'REFUNDED'))
   OR (coalesce(transaction_ref, '') <> '' AND paid_at IS NULL)
   OR (paid_at IS NOT NULL AND method <> 'CASH' AND coalesce(transaction_ref, '') = '')
UNION ALL
SELECT 'paid_after_order', CAST(p.payment_id AS VARCHAR) FROM payment AS p
WHERE EXISTS (SELECT 1 FROM sales_order AS o WHERE o.order_id = p.order_id AND p.paid_at < o.order_date)
UNION ALL
SELECT 'store_paid_at_once', CAST(p.payment_id AS VARCHAR) FROM payment AS p
WHERE EXISTS (SELECT 1 FROM sales_order AS o WHERE o.order_id = p.order_id AND o.channel_id = 2 AND p.paid_at > o.order_date + INTERVAL 300 SECOND)
