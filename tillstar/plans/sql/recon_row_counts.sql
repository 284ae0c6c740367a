-- needs: fact_sales_order, fact_sales_order_item, fact_payment, fact_shipment, fact_web_session, fact_nps_response
SELECT 'fact_sales_order' AS table_name, (SELECT count(*) FROM fact_sales_order) AS warehouse_rows, (SELECT count(*) FROM sales_order) AS source_rows
UNION ALL SELECT 'fact_sales_order_item', (SELECT count(*) FROM fact_sales_order_item), (SELECT count(*) FROM sales_order_item)
UNION ALL SELECT 'fact_payment', (SELECT count(*) FROM fact_payment), (SELECT count(*) FROM payment)
UNION ALL SELECT 'fact_shipment', (SELECT count(*) FROM fact_shipment), (SELECT count(*) FROM shipment)
UNION ALL SELECT 'fact_web_session', (SELECT count(*) FROM fact_web_session), (SELECT count(*) FROM web_session)
UNION ALL SELECT 'fact_nps_response', (SELECT count(*) FROM fact_nps_response), (SELECT count(*) FROM nps_response)
