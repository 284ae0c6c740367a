SELECT 'pk:province.province_id' AS rule, coalesce(CAST(province_id AS VARCHAR), 'NULL') AS offending_key FROM province GROUP BY province_id HAVING count(*) > 1 OR province_id IS NULL
UNION ALL SELECT 'pk:product_category.category_id', coalesce(CAST(category_id AS VARCHAR), 'NULL') FROM product_category GROUP BY category_id HAVING count(*) > 1 OR category_id IS NULL
UNION ALL SELECT 'pk:product.product_id', coalesce(CAST(product_id AS VARCHAR), 'NULL') FROM product GROUP BY product_id HAVING count(*) > 1 OR product_id IS NULL
UNION ALL SELECT 'pk:store.store_id', coalesce(CAST(store_id AS VARCHAR), 'NULL') FROM store GROUP BY store_id HAVING count(*) > 1 OR store_id IS NULL
UNION ALL SELECT 'pk:shopper.customer_id', coalesce(CAST(customer_id AS VARCHAR), 'NULL') FROM shopper GROUP BY customer_id HAVING count(*) > 1 OR customer_id IS NULL
UNION ALL SELECT 'pk:address.address_id', coalesce(CAST(address_id AS VARCHAR), 'NULL') FROM address GROUP BY address_id HAVING count(*) > 1 OR address_id IS NULL
UNION ALL SELECT 'pk:sales_order.order_id', coalesce(CAST(order_id AS VARCHAR), 'NULL') FROM sales_order GROUP BY order_id HAVING count(*) > 1 OR order_id IS NULL
UNION ALL SELECT 'pk:sales_order_item.order_item_id', coalesce(CAST(order_item_id AS VARCHAR), 'NULL') FROM sales_order_item GROUP BY order_item_id HAVING count(*) > 1 OR order_item_id IS NULL
UNION ALL SELECT 'pk:payment.payment_id', coalesce(CAST(payment_id AS VARCHAR), 'NULL') FROM payment GROUP BY payment_id HAVING count(*) > 1 OR payment_id IS NULL
UNION ALL SELECT 'pk:shipment.shipment_id', coalesce(CAST(shipment_id AS VARCHAR), 'NULL') FROM shipment GROUP BY shipment_id HAVING count(*) > 1 OR shipment_id IS NULL
UNION ALL SELECT 'pk:web_session.session_id', coalesce(CAST(session_id AS VARCHAR), 'NULL') FROM web_session GROUP BY session_id HAVING count(*) > 1 OR session_id IS NULL
UNION ALL SELECT 'pk:nps_response.nps_id', coalesce(CAST(nps_id AS VARCHAR), 'NULL') FROM nps_response GROUP BY nps_id HAVING count(*) > 1 OR nps_id IS NULL
