-- needs: dim_date, dim_product, dim_channel, dim_province, dim_store, dim_customer, dim_order_status, dim_payment_method, dim_traffic_source, dim_device, fact_sales_order, fact_sales_order_item, fact_payment, fact_shipment, fact_web_session, fact_nps_response, mart_sales_kpi, mart_order_status, mart_sales_product, mart_product_leaders, mart_customer_kpi, mart_session_mix, mart_nps_kpi, mart_nps_group, mart_delivery_kpi, mart_payment_kpi, mart_growth, mart_dim_period, mart_dim_channel, mart_dim_province
SELECT 'dim_date' AS table_name, 'model' AS folder, (SELECT count(*) FROM dim_date) AS rows
UNION ALL SELECT 'dim_product' AS table_name, 'model' AS folder, (SELECT count(*) FROM dim_product) AS rows
UNION ALL SELECT 'dim_channel' AS table_name, 'model' AS folder, (SELECT count(*) FROM dim_channel) AS rows
UNION ALL SELECT 'dim_province' AS table_name, 'model' AS folder, (SELECT count(*) FROM dim_province) AS rows
UNION ALL SELECT 'dim_store' AS table_name, 'model' AS folder, (SELECT count(*) FROM dim_store) AS rows
UNION ALL SELECT 'dim_customer' AS table_name, 'model' AS folder, (SELECT count(*) FROM dim_customer) AS rows
UNION ALL SELECT 'dim_order_status' AS table_name, 'model' AS folder, (SELECT count(*) FROM dim_order_status) AS rows
UNION ALL SELECT 'dim_payment_method' AS table_name, 'model' AS folder, (SELECT count(*) FROM dim_payment_method) AS rows
UNION ALL SELECT 'dim_traffic_source' AS table_name, 'model' AS folder, (SELECT count(*) FROM dim_traffic_source) AS rows
UNION ALL SELECT 'dim_device' AS table_name, 'model' AS folder, (SELECT count(*) FROM dim_device) AS rows
UNION ALL SELECT 'fact_sales_order' AS table_name, 'model' AS folder, (SELECT count(*) FROM fact_sales_order) AS rows
UNION ALL SELECT 'fact_sales_order_item' AS table_name, 'model' AS folder, (SELECT count(*) FROM fact_sales_order_item) AS rows
UNION ALL SELECT 'fact_payment' AS table_name, 'model' AS folder, (SELECT count(*) FROM fact_payment) AS rows
UNION ALL SELECT 'fact_shipment' AS table_name, 'model' AS folder, (SELECT count(*) FROM fact_shipment) AS rows
UNION ALL SELECT 'fact_web_session' AS table_name, 'model' AS folder, (SELECT count(*) FROM fact_web_session) AS rows
UNION ALL SELECT 'fact_nps_response' AS table_name, 'model' AS folder, (SELECT count(*) FROM fact_nps_response) AS rows
UNION ALL SELECT 'mart_sales_kpi' AS table_name, 'marts' AS folder, (SELECT count(*) FROM mart_sales_kpi) AS rows
UNION ALL SELECT 'mart_order_status' AS table_name, 'marts' AS folder, (SELECT count(*) FROM mart_order_status) AS rows
UNION ALL SELECT 'mart_sales_product' AS table_name, 'marts' AS folder, (SELECT count(*) FROM mart_sales_product) AS rows
UNION ALL SELECT 'mart_product_leaders' AS table_name, 'marts' AS folder, (SELECT count(*) FROM mart_product_leaders) AS rows
UNION ALL SELECT 'mart_customer_kpi' AS table_name, 'marts' AS folder, (SELECT count(*) FROM mart_customer_kpi) AS rows
UNION ALL SELECT 'mart_session_mix' AS table_name, 'marts' AS folder, (SELECT count(*) FROM mart_session_mix) AS rows
UNION ALL SELECT 'mart_nps_kpi' AS table_name, 'marts' AS folder, (SELECT count(*) FROM mart_nps_kpi) AS rows
UNION ALL SELECT 'mart_nps_group' AS table_name, 'marts' AS folder, (SELECT count(*) FROM mart_nps_group) AS rows
UNION ALL SELECT 'mart_delivery_kpi' AS table_name, 'marts' AS folder, (SELECT count(*) FROM mart_delivery_kpi) AS rows
UNION ALL SELECT 'mart_payment_kpi' AS table_name, 'marts' AS folder, (SELECT count(*) FROM mart_payment_kpi) AS rows
UNION ALL SELECT 'mart_growth' AS table_name, 'marts' AS folder, (SELECT count(*) FROM mart_growth) AS rows
UNION ALL SELECT 'mart_dim_period' AS table_name, 'marts' AS folder, (SELECT count(*) FROM mart_dim_period) AS rows
UNION ALL SELECT 'mart_dim_channel' AS table_name, 'marts' AS folder, (SELECT count(*) FROM mart_dim_channel) AS rows
UNION ALL SELECT 'mart_dim_province' AS table_name, 'marts' AS folder, (SELECT count(*) FROM mart_dim_province) AS rows
