-- needs: dim_date, dim_product, dim_channel, dim_province, dim_store, dim_customer, dim_order_status, dim_payment_method, dim_traffic_source, dim_device, fact_sales_order, fact_sales_order_item, fact_payment, fact_shipment, fact_web_session, fact_nps_response
SELECT kind, table_name, column_name, CAST(violations AS BIGINT) AS violations FROM (
SELECT 'primary_key' AS kind, 'dim_date' AS table_name, 'date_key' AS column_name, coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS violations FROM (SELECT date_key AS k, count(*) AS n FROM dim_date GROUP BY date_key)
UNION ALL SELECT 'primary_key' AS kind, 'dim_product' AS table_name, 'product_key' AS column_name, coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS violations FROM (SELECT product_key AS k, count(*) AS n FROM dim_product GROUP BY product_key)
UNION ALL SELECT 'primary_key' AS kind, 'dim_channel' AS table_name, 'channel_key' AS column_name, coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS violations FROM (SELECT channel_key AS k, count(*) AS n FROM dim_channel GROUP BY channel_key)
UNION ALL SELECT 'primary_key' AS kind, 'dim_province' AS table_name, 'province_key' AS column_name, coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS violations FROM (SELECT province_key AS k, count(*) AS n FROM dim_province GROUP BY province_key)
UNION ALL SELECT 'primary_key' AS kind, 'dim_store' AS table_name, 'store_key' AS column_name, coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS violations FROM (SELECT store_key AS k, count(*) AS n FROM dim_store GROUP BY store_key)
UNION ALL SELECT 'primary_key' AS kind, 'dim_customer' AS table_name, 'customer_key' AS column_name, coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS violations FROM (SELECT customer_key AS k, count(*) AS n FROM dim_customer GROUP BY customer_key)
UNION ALL SELECT 'primary_key' AS kind, 'dim_order_status' AS table_name, 'order_status_key' AS column_name, coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS violations FROM (SELECT order_status_key AS k, count(*) AS n FROM dim_order_status GROUP BY order_status_key)
UNION ALL SELECT 'primary_key' AS kind, 'dim_payment_method' AS table_name, 'payment_method_key' AS column_name, coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS violations FROM (SELECT payment_method_key AS k, count(*) AS n FROM dim_payment_method GROUP BY payment_method_key)
UNION ALL SELECT 'primary_key' AS kind, 'dim_traffic_source' AS table_name, 'traffic_source_key' AS column_name, coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS violations FROM (SELECT traffic_source_key AS k, count(*) AS n FROM dim_traffic_source GROUP BY traffic_source_key)
UNION ALL SELECT 'primary_key' AS kind, 'dim_device' AS table_name, 'device_key' AS column_name, coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS violations FROM (SELECT device_key AS k, count(*) AS n FROM dim_device GROUP BY device_key)
UNION ALL SELECT 'primary_key' AS kind, 'fact_sales_order' AS table_name, 'order_id' AS column_name, coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS violations FROM (SELECT order_id AS k, count(*) AS n FROM fact_sales_order GROUP BY order_id)
UNION ALL SELECT 'foreign_key', 'fact_sales_order', 'order_date_key', count(*) FROM fact_sales_order AS f WHERE NOT EXISTS (SELECT 1 FROM dim_date AS d WHERE d.date_key = f.order_date_key)
UNION ALL SELECT 'foreign_key', 'fact_sales_order', 'customer_key', count(*) FROM fact_sales_order AS f WHERE NOT EXISTS (SELECT 1 FROM dim_customer AS d WHERE d.customer_key = f.customer_key)
UNION ALL SELECT 'foreign_key', 'fact_sales_order', 'channel_key', count(*) FROM fact_sales_order AS f WHERE NOT EXISTS (SELECT 1 FROM dim_channel AS d WHERE d.channel_key = f.channel_key)
UNION ALL SELECT 'foreign_key', 'fact_sales_order', 'store_key', count(*) FROM fact_sales_order AS f WHERE NOT EXISTS (SELECT 1 FROM dim_store AS d WHERE d.store_key = f.store_key)
UNION ALL SELECT 'foreign_key', 'fact_sales_order', 'province_key', count(*) FROM fact_sales_order AS f WHERE NOT EXISTS (SELECT 1 FROM dim_province AS d WHERE d.province_key = f.province_key)
UNION ALL SELECT 'foreign_key', 'fact_sales_order', 'order_status_key', count(*) FROM fact_sales_order AS f WHERE NOT EXISTS (SELECT 1 FROM dim_order_status AS d WHERE d.order_status_key = f.order_status_key)
UNION ALL SELECT 'foreign_key', 'fact_sales_order', 'payment_method_key', count(*) FROM fact_sales_order AS f WHERE NOT EXISTS (SELECT 1 FROM dim_payment_method AS d WHERE d.payment_method_key = f.payment_method_key)
UNION ALL SELECT 'not_null', 'fact_sales_order', 'order_date_key', count(*) FILTER (WHERE order_date_key IS NULL) FROM fact_sales_order
UNION ALL SELECT 'not_null', 'fact_sales_order', 'customer_key', count(*) FILTER (WHERE customer_key IS NULL) FROM fact_sales_order
UNION ALL SELECT 'not_null', 'fact_sales_order', 'channel_key', count(*) FILTER (WHERE channel_key IS NULL) FROM fact_sales_order
UNION ALL SELECT 'not_null', 'fact_sales_order', 'store_key', count(*) FILTER (WHERE store_key IS NULL) FROM fact_sales_order
UNION ALL SELECT 'not_null', 'fact_sales_order', 'province_key', count(*) FILTER (WHERE province_key IS NULL) FROM fact_sales_order
UNION ALL SELECT 'not_null', 'fact_sales_order', 'order_status_key', count(*) FILTER (WHERE order_status_key IS NULL) FROM fact_sales_order
UNION ALL SELECT 'not_null', 'fact_sales_order', 'payment_method_key', count(*) FILTER (WHERE payment_method_key IS NULL) FROM fact_sales_order
UNION ALL SELECT 'not_null', 'fact_sales_order', 'is_sale', count(*) FILTER (WHERE is_sale IS NULL) FROM fact_sales_order
UNION ALL SELECT 'not_null', 'fact_sales_order', 'item_lines', count(*) FILTER (WHERE item_lines IS NULL) FROM fact_sales_order
UNION ALL SELECT 'not_null', 'fact_sales_order', 'units', count(*) FILTER (WHERE units IS NULL) FROM fact_sales_order
UNION ALL SELECT 'not_null', 'fact_sales_order', 'subtotal', count(*) FILTER (WHERE subtotal IS NULL) FROM fact_sales_order
UNION ALL SELECT 'not_null', 'fact_sales_order', 'discount_amount', count(*) FILTER (WHERE discount_amount IS NULL) FROM fact_sales_order
UNION ALL SELECT 'not_null', 'fact_sales_order', 'tax_amount', count(*) FILTER (WHERE tax_amount IS NULL) FROM fact_sales_order
UNION ALL SELECT 'not_null', 'fact_sales_order', 'shipping_fee', count(*) FILTER (WHERE shipping_fee IS NULL) FROM fact_sales_order
UNION ALL SELECT 'not_null', 'fact_sales_order', 'total_amount', count(*) FILTER (WHERE total_amount IS NULL) FROM fact_sales_order
UNION ALL SELECT 'not_null', 'fact_sales_order', 'sales_amount', count(*) FILTER (WHERE sales_amount IS NULL) FROM fact_sales_order
UNION ALL SELECT 'not_null', 'fact_sales_order', 'sale_count', count(*) FILTER (WHERE sale_count IS NULL) FROM fact_sales_order
UNION ALL SELECT 'not_null', 'fact_sales_order', 'sales_net_amount', count(*) FILTER (WHERE sales_net_amount IS NULL) FROM fact_sales_order
UNION ALL SELECT 'primary_key' AS kind, 'fact_sales_order_item' AS table_name, 'order_item_id' AS column_name, coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS violations FROM (SELECT order_item_id AS k, count(*) AS n FROM fact_sales_order_item GROUP BY order_item_id)
UNION ALL SELECT 'foreign_key', 'fact_sales_order_item', 'order_date_key', count(*) FROM fact_sales_order_item AS f WHERE NOT EXISTS (SELECT 1 FROM dim_date AS d WHERE d.date_key = f.order_date_key)
UNION ALL SELECT 'foreign_key', 'fact_sales_order_item', 'product_key', count(*) FROM fact_sales_order_item AS f WHERE NOT EXISTS (SELECT 1 FROM dim_product AS d WHERE d.product_key = f.product_key)
UNION ALL SELECT 'foreign_key', 'fact_sales_order_item', 'customer_key', count(*) FROM fact_sales_order_item AS f WHERE NOT EXISTS (SELECT 1 FROM dim_customer AS d WHERE d.customer_key = f.customer_key)
UNION ALL SELECT 'foreign_key', 'fact_sales_order_item', 'channel_key', count(*) FROM fact_sales_order_item AS f WHERE NOT EXISTS (SELECT 1 FROM dim_channel AS d WHERE d.channel_key = f.channel_key)
UNION ALL SELECT 'foreign_key', 'fact_sales_order_item', 'store_key', count(*) FROM fact_sales_order_item AS f WHERE NOT EXISTS (SELECT 1 FROM dim_store AS d WHERE d.store_key = f.store_key)
UNION ALL SELECT 'foreign_key', 'fact_sales_order_item', 'province_key', count(*) FROM fact_sales_order_item AS f WHERE NOT EXISTS (SELECT 1 FROM dim_province AS d WHERE d.province_key = f.province_key)
UNION ALL SELECT 'foreign_key', 'fact_sales_order_item', 'order_status_key', count(*) FROM fact_sales_order_item AS f WHERE NOT EXISTS (SELECT 1 FROM dim_order_status AS d WHERE d.order_status_key = f.order_status_key)
UNION ALL SELECT 'not_null', 'fact_sales_order_item', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM fact_sales_order_item
UNION ALL SELECT 'not_null', 'fact_sales_order_item', 'order_date_key', count(*) FILTER (WHERE order_date_key IS NULL) FROM fact_sales_order_item
UNION ALL SELECT 'not_null', 'fact_sales_order_item', 'product_key', count(*) FILTER (WHERE product_key IS NULL) FROM fact_sales_order_item
UNION ALL SELECT 'not_null', 'fact_sales_order_item', 'customer_key', count(*) FILTER (WHERE customer_key IS NULL) FROM fact_sales_order_item
UNION ALL SELECT 'not_null', 'fact_sales_order_item', 'channel_key', count(*) FILTER (WHERE channel_key IS NULL) FROM fact_sales_order_item
UNION ALL SELECT 'not_null', 'fact_sales_order_item', 'store_key', count(*) FILTER (WHERE store_key IS NULL) FROM fact_sales_order_item
UNION ALL SELECT 'not_null', 'fact_sales_order_item', 'province_key', count(*) FILTER (WHERE province_key IS NULL) FROM fact_sales_order_item
UNION ALL SELECT 'not_null', 'fact_sales_order_item', 'order_status_key', count(*) FILTER (WHERE order_status_key IS NULL) FROM fact_sales_order_item
UNION ALL SELECT 'not_null', 'fact_sales_order_item', 'is_sale', count(*) FILTER (WHERE is_sale IS NULL) FROM fact_sales_order_item
UNION ALL SELECT 'not_null', 'fact_sales_order_item', 'quantity', count(*) FILTER (WHERE quantity IS NULL) FROM fact_sales_order_item
UNION ALL SELECT 'not_null', 'fact_sales_order_item', 'unit_price', count(*) FILTER (WHERE unit_price IS NULL) FROM fact_sales_order_item
UNION ALL SELECT 'not_null', 'fact_sales_order_item', 'discount_amount', count(*) FILTER (WHERE discount_amount IS NULL) FROM fact_sales_order_item
UNION ALL SELECT 'not_null', 'fact_sales_order_item', 'line_total', count(*) FILTER (WHERE line_total IS NULL) FROM fact_sales_order_item
UNION ALL SELECT 'not_null', 'fact_sales_order_item', 'sales_line_total', count(*) FILTER (WHERE sales_line_total IS NULL) FROM fact_sales_order_item
UNION ALL SELECT 'primary_key' AS kind, 'fact_payment' AS table_name, 'payment_id' AS column_name, coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS violations FROM (SELECT payment_id AS k, count(*) AS n FROM fact_payment GROUP BY payment_id)
UNION ALL SELECT 'foreign_key', 'fact_payment', 'order_date_key', count(*) FROM fact_payment AS f WHERE NOT EXISTS (SELECT 1 FROM dim_date AS d WHERE d.date_key = f.order_date_key)
UNION ALL SELECT 'foreign_key', 'fact_payment', 'paid_date_key', count(*) FROM fact_payment AS f WHERE paid_date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date AS d WHERE d.date_key = f.paid_date_key)
UNION ALL SELECT 'foreign_key', 'fact_payment', 'channel_key', count(*) FROM fact_payment AS f WHERE NOT EXISTS (SELECT 1 FROM dim_channel AS d WHERE d.channel_key = f.channel_key)
UNION ALL SELECT 'foreign_key', 'fact_payment', 'payment_method_key', count(*) FROM fact_payment AS f WHERE NOT EXISTS (SELECT 1 FROM dim_payment_method AS d WHERE d.payment_method_key = f.payment_method_key)
UNION ALL SELECT 'not_null', 'fact_payment', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM fact_payment
UNION ALL SELECT 'not_null', 'fact_payment', 'order_date_key', count(*) FILTER (WHERE order_date_key IS NULL) FROM fact_payment
UNION ALL SELECT 'not_null', 'fact_payment', 'channel_key', count(*) FILTER (WHERE channel_key IS NULL) FROM fact_payment
UNION ALL SELECT 'not_null', 'fact_payment', 'payment_method_key', count(*) FILTER (WHERE payment_method_key IS NULL) FROM fact_payment
UNION ALL SELECT 'not_null', 'fact_payment', 'payment_status', count(*) FILTER (WHERE payment_status IS NULL) FROM fact_payment
UNION ALL SELECT 'not_null', 'fact_payment', 'amount', count(*) FILTER (WHERE amount IS NULL) FROM fact_payment
UNION ALL SELECT 'primary_key' AS kind, 'fact_shipment' AS table_name, 'shipment_id' AS column_name, coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS violations FROM (SELECT shipment_id AS k, count(*) AS n FROM fact_shipment GROUP BY shipment_id)
UNION ALL SELECT 'foreign_key', 'fact_shipment', 'order_date_key', count(*) FROM fact_shipment AS f WHERE NOT EXISTS (SELECT 1 FROM dim_date AS d WHERE d.date_key = f.order_date_key)
UNION ALL SELECT 'foreign_key', 'fact_shipment', 'shipped_date_key', count(*) FROM fact_shipment AS f WHERE shipped_date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date AS d WHERE d.date_key = f.shipped_date_key)
UNION ALL SELECT 'foreign_key', 'fact_shipment', 'delivered_date_key', count(*) FROM fact_shipment AS f WHERE delivered_date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date AS d WHERE d.date_key = f.delivered_date_key)
UNION ALL SELECT 'foreign_key', 'fact_shipment', 'channel_key', count(*) FROM fact_shipment AS f WHERE NOT EXISTS (SELECT 1 FROM dim_channel AS d WHERE d.channel_key = f.channel_key)
UNION ALL SELECT 'foreign_key', 'fact_shipment', 'store_key', count(*) FROM fact_shipment AS f WHERE NOT EXISTS (SELECT 1 FROM dim_store AS d WHERE d.store_key = f.store_key)
UNION ALL SELECT 'foreign_key', 'fact_shipment', 'province_key', count(*) FROM fact_shipment AS f WHERE NOT EXISTS (SELECT 1 FROM dim_province AS d WHERE d.province_key = f.province_key)
UNION ALL SELECT 'not_null', 'fact_shipment', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM fact_shipment
UNION ALL SELECT 'not_null', 'fact_shipment', 'order_date_key', count(*) FILTER (WHERE order_date_key IS NULL) FROM fact_shipment
UNION ALL SELECT 'not_null', 'fact_shipment', 'channel_key', count(*) FILTER (WHERE channel_key IS NULL) FROM fact_shipment
UNION ALL SELECT 'not_null', 'fact_shipment', 'store_key', count(*) FILTER (WHERE store_key IS NULL) FROM fact_shipment
UNION ALL SELECT 'not_null', 'fact_shipment', 'province_key', count(*) FILTER (WHERE province_key IS NULL) FROM fact_shipment
UNION ALL SELECT 'not_null', 'fact_shipment', 'shipment_status', count(*) FILTER (WHERE shipment_status IS NULL) FROM fact_shipment
UNION ALL SELECT 'primary_key' AS kind, 'fact_web_session' AS table_name, 'session_id' AS column_name, coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS violations FROM (SELECT session_id AS k, count(*) AS n FROM fact_web_session GROUP BY session_id)
UNION ALL SELECT 'foreign_key', 'fact_web_session', 'date_key', count(*) FROM fact_web_session AS f WHERE NOT EXISTS (SELECT 1 FROM dim_date AS d WHERE d.date_key = f.date_key)
UNION ALL SELECT 'foreign_key', 'fact_web_session', 'customer_key', count(*) FROM fact_web_session AS f WHERE NOT EXISTS (SELECT 1 FROM dim_customer AS d WHERE d.customer_key = f.customer_key)
UNION ALL SELECT 'foreign_key', 'fact_web_session', 'traffic_source_key', count(*) FROM fact_web_session AS f WHERE NOT EXISTS (SELECT 1 FROM dim_traffic_source AS d WHERE d.traffic_source_key = f.traffic_source_key)
UNION ALL SELECT 'foreign_key', 'fact_web_session', 'device_key', count(*) FROM fact_web_session AS f WHERE NOT EXISTS (SELECT 1 FROM dim_device AS d WHERE d.device_key = f.device_key)
UNION ALL SELECT 'foreign_key', 'fact_web_session', 'active_customer_key', count(*) FROM fact_web_session AS f WHERE active_customer_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer AS d WHERE d.customer_key = f.active_customer_key)
UNION ALL SELECT 'not_null', 'fact_web_session', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM fact_web_session
UNION ALL SELECT 'not_null', 'fact_web_session', 'customer_key', count(*) FILTER (WHERE customer_key IS NULL) FROM fact_web_session
UNION ALL SELECT 'not_null', 'fact_web_session', 'traffic_source_key', count(*) FILTER (WHERE traffic_source_key IS NULL) FROM fact_web_session
UNION ALL SELECT 'not_null', 'fact_web_session', 'device_key', count(*) FILTER (WHERE device_key IS NULL) FROM fact_web_session
UNION ALL SELECT 'not_null', 'fact_web_session', 'is_logged_in', count(*) FILTER (WHERE is_logged_in IS NULL) FROM fact_web_session
UNION ALL SELECT 'primary_key' AS kind, 'fact_nps_response' AS table_name, 'nps_id' AS column_name, coalesce(sum(n) FILTER (WHERE k IS NULL OR n > 1), 0) AS violations FROM (SELECT nps_id AS k, count(*) AS n FROM fact_nps_response GROUP BY nps_id)
UNION ALL SELECT 'foreign_key', 'fact_nps_response', 'date_key', count(*) FROM fact_nps_response AS f WHERE NOT EXISTS (SELECT 1 FROM dim_date AS d WHERE d.date_key = f.date_key)
UNION ALL SELECT 'foreign_key', 'fact_nps_response', 'customer_key', count(*) FROM fact_nps_response AS f WHERE NOT EXISTS (SELECT 1 FROM dim_customer AS d WHERE d.customer_key = f.customer_key)
UNION ALL SELECT 'foreign_key', 'fact_nps_response', 'channel_key', count(*) FROM fact_nps_response AS f WHERE NOT EXISTS (SELECT 1 FROM dim_channel AS d WHERE d.channel_key = f.channel_key)
UNION ALL SELECT 'not_null', 'fact_nps_response', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM fact_nps_response
UNION ALL SELECT 'not_null', 'fact_nps_response', 'customer_key', count(*) FILTER (WHERE customer_key IS NULL) FROM fact_nps_response
UNION ALL SELECT 'not_null', 'fact_nps_response', 'channel_key', count(*) FILTER (WHERE channel_key IS NULL) FROM fact_nps_response
UNION ALL SELECT 'not_null', 'fact_nps_response', 'score', count(*) FILTER (WHERE score IS NULL) FROM fact_nps_response
UNION ALL SELECT 'not_null', 'fact_nps_response', 'nps_group', count(*) FILTER (WHERE nps_group IS NULL) FROM fact_nps_response
UNION ALL SELECT 'not_null', 'fact_nps_response', 'is_promoter', count(*) FILTER (WHERE is_promoter IS NULL) FROM fact_nps_response
UNION ALL SELECT 'not_null', 'fact_nps_response', 'is_passive', count(*) FILTER (WHERE is_passive IS NULL) FROM fact_nps_response
UNION ALL SELECT 'not_null', 'fact_nps_response', 'is_detractor', count(*) FILTER (WHERE is_detractor IS NULL) FROM fact_nps_response
UNION ALL SELECT 'not_null', 'fact_nps_response', 'has_comment', count(*) FILTER (WHERE has_comment IS NULL) FROM fact_nps_response
UNION ALL SELECT 'not_null', 'fact_nps_response', 'nps_points', count(*) FILTER (WHERE nps_points IS NULL) FROM fact_nps_response
UNION ALL SELECT 'not_null', 'dim_customer', 'full_name', count(*) FILTER (WHERE full_name IS NULL) FROM dim_customer
UNION ALL SELECT 'not_null', 'dim_customer', 'status', count(*) FILTER (WHERE status IS NULL) FROM dim_customer
) AS c WHERE violations > 0
