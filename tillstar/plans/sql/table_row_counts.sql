SELECT 'province' AS table_name, count(*) AS row_count FROM province
UNION ALL SELECT 'product_category', count(*) FROM product_category
UNION ALL SELECT 'product', count(*) FROM product
UNION ALL SELECT 'store', count(*) FROM store
UNION ALL SELECT 'shopper', count(*) FROM shopper
UNION ALL SELECT 'address', count(*) FROM address
UNION ALL SELECT 'sales_order', count(*) FROM sales_order
UNION ALL SELECT 'sales_order_item', count(*) FROM sales_order_item
UNION ALL SELECT 'payment', count(*) FROM payment
UNION ALL SELECT 'shipment', count(*) FROM shipment
UNION ALL SELECT 'web_session', count(*) FROM web_session
UNION ALL SELECT 'nps_response', count(*) FROM nps_response
