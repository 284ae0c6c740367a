-- needs: dim_date, dim_product, dim_channel, dim_province, dim_store, dim_customer, dim_order_status, dim_payment_method, dim_traffic_source, dim_device, fact_sales_order, fact_sales_order_item, fact_payment, fact_shipment, fact_web_session, fact_nps_response, mart_sales_kpi, mart_order_status, mart_sales_product, mart_product_leaders, mart_customer_kpi, mart_session_mix, mart_nps_kpi, mart_nps_group, mart_delivery_kpi, mart_payment_kpi, mart_growth, mart_dim_period, mart_dim_channel, mart_dim_province, star_constraints
SELECT table_name, row_count, (SELECT count(*) FROM star_constraints) = 0 AS published FROM (
SELECT 'dim_date' AS table_name, (SELECT count(*) FROM dim_date) AS row_count
UNION ALL SELECT 'dim_product' AS table_name, (SELECT count(*) FROM dim_product) AS row_count
UNION ALL SELECT 'dim_channel' AS table_name, (SELECT count(*) FROM dim_channel) AS row_count
UNION ALL SELECT 'dim_province' AS table_name, (SELECT count(*) FROM dim_province) AS row_count
UNION ALL SELECT 'dim_store' AS table_name, (SELECT count(*) FROM dim_store) AS row_count
UNION ALL SELECT 'dim_customer' AS table_name, (SELECT count(*) FROM dim_customer) AS row_count
UNION ALL SELECT 'dim_order_status' AS table_name, (SELECT count(*) FROM dim_order_status) AS row_count
UNION ALL SELECT 'dim_payment_method' AS table_name, (SELECT count(*) FROM dim_payment_method) AS row_count
UNION ALL SELECT 'dim_traffic_source' AS table_name, (SELECT count(*) FROM dim_traffic_source) AS row_count
UNION ALL SELECT 'dim_device' AS table_name, (SELECT count(*) FROM dim_device) AS row_count
UNION ALL SELECT 'fact_sales_order' AS table_name, (SELECT count(*) FROM fact_sales_order) AS row_count
UNION ALL SELECT 'fact_sales_order_item' AS table_name, (SELECT count(*) FROM fact_sales_order_item) AS row_count
UNION ALL SELECT 'fact_payment' AS table_name, (SELECT count(*) FROM fact_payment) AS row_count
UNION ALL SELECT 'fact_shipment' AS table_name, (SELECT count(*) FROM fact_shipment) AS row_count
UNION ALL SELECT 'fact_web_session' AS table_name, (SELECT count(*) FROM fact_web_session) AS row_count
UNION ALL SELECT 'fact_nps_response' AS table_name, (SELECT count(*) FROM fact_nps_response) AS row_count
UNION ALL SELECT 'mart_sales_kpi' AS table_name, (SELECT count(*) FROM mart_sales_kpi) AS row_count
UNION ALL SELECT 'mart_order_status' AS table_name, (SELECT count(*) FROM mart_order_status) AS row_count
UNION ALL SELECT 'mart_sales_product' AS table_name, (SELECT count(*) FROM mart_sales_product) AS row_count
UNION ALL SELECT 'mart_product_leaders' AS table_name, (SELECT count(*) FROM mart_product_leaders) AS row_count
UNION ALL SELECT 'mart_customer_kpi' AS table_name, (SELECT count(*) FROM mart_customer_kpi) AS row_count
UNION ALL SELECT 'mart_session_mix' AS table_name, (SELECT count(*) FROM mart_session_mix) AS row_count
UNION ALL SELECT 'mart_nps_kpi' AS table_name, (SELECT count(*) FROM mart_nps_kpi) AS row_count
UNION ALL SELECT 'mart_nps_group' AS table_name, (SELECT count(*) FROM mart_nps_group) AS row_count
UNION ALL SELECT 'mart_delivery_kpi' AS table_name, (SELECT count(*) FROM mart_delivery_kpi) AS row_count
UNION ALL SELECT 'mart_payment_kpi' AS table_name, (SELECT count(*) FROM mart_payment_kpi) AS row_count
UNION ALL SELECT 'mart_growth' AS table_name, (SELECT count(*) FROM mart_growth) AS row_count
UNION ALL SELECT 'mart_dim_period' AS table_name, (SELECT count(*) FROM mart_dim_period) AS row_count
UNION ALL SELECT 'mart_dim_channel' AS table_name, (SELECT count(*) FROM mart_dim_channel) AS row_count
UNION ALL SELECT 'mart_dim_province' AS table_name, (SELECT count(*) FROM mart_dim_province) AS row_count
) AS t
