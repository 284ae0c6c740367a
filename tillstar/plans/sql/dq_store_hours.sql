SELECT 'store_hours' AS rule, CAST(order_id AS VARCHAR) AS offending_key FROM sales_order
WHERE channel_id = 2 AND (isodow(order_date) = 7 OR hour(order_date) < 10 OR hour(order_date) > 20
      OR (month(order_date), day(order_date)) IN ((1, 1), (5, 1), (12, 25)))
