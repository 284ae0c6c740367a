WITH fs AS (SELECT order_id, arg_min_null(delivered_at, shipment_id) AS delivered_at FROM shipment GROUP BY order_id),
eligible AS (
    SELECT o.customer_id, o.channel_id,
           CASE WHEN fs.order_id IS NOT NULL THEN CAST(fs.delivered_at AS DATE) + 7 ELSE CAST(o.order_date AS DATE) + 1 END AS d
    FROM sales_order AS o LEFT JOIN fs ON fs.order_id = o.order_id
    WHERE o.status IN ('FULFILLED', 'REFUNDED')
)
SELECT 'nps_after_purchase' AS rule, CAST(n.nps_id AS VARCHAR) AS offending_key FROM nps_response AS n
WHERE n.customer_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM eligible AS e WHERE e.customer_id = n.customer_id AND e.channel_id = n.channel_id AND e.d <= CAST(n.responded_at AS DATE))
