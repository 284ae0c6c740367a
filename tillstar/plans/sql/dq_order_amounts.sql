WITH l AS (SELECT order_id, sum(line_total) AS s FROM sales_order_item GROUP BY order_id),
o AS (SELECT o.*, coalesce(l.s, 0) AS lines FROM sales_order AS o LEFT JOIN l ON l.order_id = o.order_id)
SELECT 'subtotal' AS rule, CAST(order_id AS VARCHAR) AS offending_key FROM o WHERE abs(lines - subtotal) > 0.01
UNION ALL SELECT 'tax', CAST(order_id AS VARCHAR) FROM o WHERE abs(round(subtotal * 0.21, 2) - tax_amount) > 0.01
UNION ALL SELECT 'order_total', CAST(order_id AS VARCHAR) FROM o WHERE abs(subtotal + tax_amount + shipping_fee - total_amount) > 0.01
