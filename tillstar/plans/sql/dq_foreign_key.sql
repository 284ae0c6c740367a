SELECT 'fk:address.province_id' AS rule, CAST(c.province_id AS VARCHAR) AS offending_key FROM address AS c WHERE c.province_id IS NOT NULL AND c.province_id NOT IN (SELECT province_id FROM province WHERE province_id IS NOT NULL)
UNION ALL SELECT 'fk:store.address_id', CAST(address_id AS VARCHAR) FROM store WHERE address_id IS NOT NULL AND address_id NOT IN (SELECT address_id FROM address WHERE address_id IS NOT NULL)
UNION ALL SELECT 'fk:product.category_id', CAST(category_id AS VARCHAR) FROM product WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM product_category WHERE category_id IS NOT NULL)
UNION ALL SELECT 'fk:product_category.parent_id', CAST(parent_id AS VARCHAR) FROM product_category WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT category_id FROM product_category WHERE category_id IS NOT NULL)
UNION ALL SELECT 'fk:sales_order.customer_id', CAST(customer_id AS VARCHAR) FROM sales_order WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shopper WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'fk:sales_order.store_id', CAST(store_id AS VARCHAR) FROM sales_order WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM store WHERE store_id IS NOT NULL)
UNION ALL SELECT 'fk:sales_order.billing_address_id', CAST(billing_address_id AS VARCHAR) FROM sales_order WHERE billing_address_id IS NOT NULL AND billing_address_id NOT IN (SELECT address_id FROM address WHERE address_id IS NOT NULL)
UNION ALL SELECT 'fk:sales_order.shipping_address_id', CAST(shipping_address_id AS VARCHAR) FROM sales_order WHERE shipping_address_id IS NOT NULL AND shipping_address_id NOT IN (SELECT address_id FROM address WHERE address_id IS NOT NULL)
UNION ALL SELECT 'fk:sales_order.channel_id', CAST(channel_id AS VARCHAR) FROM sales_order WHERE channel_id IS NOT NULL AND channel_id NOT IN (1, 2)
UNION ALL SELECT 'fk:sales_order_item.order_id', CAST(order_id AS VARCHAR) FROM sales_order_item WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM sales_order WHERE order_id IS NOT NULL)
UNION ALL SELECT 'fk:sales_order_item.product_id', CAST(product_id AS VARCHAR) FROM sales_order_item WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product WHERE product_id IS NOT NULL)
UNION ALL SELECT 'fk:payment.order_id', CAST(order_id AS VARCHAR) FROM payment WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM sales_order WHERE order_id IS NOT NULL)
UNION ALL SELECT 'fk:shipment.order_id', CAST(order_id AS VARCHAR) FROM shipment WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM sales_order WHERE order_id IS NOT NULL)
UNION ALL SELECT 'fk:web_session.customer_id', CAST(customer_id AS VARCHAR) FROM web_session WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shopper WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'fk:nps_response.customer_id', CAST(customer_id AS VARCHAR) FROM nps_response WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shopper WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'fk:nps_response.channel_id', CAST(channel_id AS VARCHAR) FROM nps_response WHERE channel_id IS NOT NULL AND channel_id NOT IN (1, 2)
