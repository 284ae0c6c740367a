SELECT 'score_range' AS rule, CAST(nps_id AS VARCHAR) AS offending_key FROM nps_response WHERE score < 0 OR score > 10
UNION ALL SELECT 'positive_quantity', CAST(order_item_id AS VARCHAR) FROM sales_order_item WHERE quantity <= 0
UNION ALL SELECT 'ascii_email', CAST(customer_id AS VARCHAR) FROM shopper WHERE regexp_matches(email, '[^\x00-\x7F]')
