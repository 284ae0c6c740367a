SELECT 'order_in_session' AS rule, CAST(o.order_id AS VARCHAR) AS offending_key FROM sales_order AS o
WHERE o.channel_id = 1 AND NOT EXISTS (
    SELECT 1 FROM web_session AS w
    WHERE w.customer_id = o.customer_id AND w.started_at <= o.order_date AND (w.ended_at IS NULL OR o.order_date <= w.ended_at))
