SELECT 'line_total' AS rule, CAST(order_item_id AS VARCHAR) AS offending_key FROM sales_order_item
WHERE abs(quantity * unit_price - discount_amount - line_total) > 0.01
UNION ALL
SELECT 'list_price', CAST(i.order_item_id AS VARCHAR) FROM sales_order_item AS i JOIN product AS p ON p.product_id = i.product_id WHERE i.unit_price <> p.list_price
UNION ALL
SELECT 'one_line_per_product', CAST(order_id AS VARCHAR) || '/' || CAST(product_id AS VARCHAR) FROM sales_order_item GROUP BY order_id, product_id HAVING count(*) > 1
UNION ALL
SELECT 'order_has_items', CAST(o.order_id AS VARCHAR) FROM sales_order AS o WHERE NOT EXISTS (SELECT 1 FROM sales_order_item AS i WHERE i.order_id = o.order_id)
