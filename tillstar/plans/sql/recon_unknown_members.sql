-- needs: fact_sales_order, fact_web_session, fact_nps_response
SELECT (SELECT count(*) FROM fact_sales_order WHERE province_key = -1) AS order_unknown_province,
       (SELECT count(*) FROM fact_sales_order WHERE customer_key = -1) AS order_unknown_customer,
       (SELECT count(*) FROM fact_web_session WHERE customer_key = -1) AS session_unknown_customer,
       (SELECT count(*) FROM fact_nps_response WHERE customer_key = -1) AS nps_unknown_customer
