-- needs: mart_customer_kpi, mart_nps_kpi, mart_nps_group, mart_delivery_kpi, mart_payment_kpi, fact_web_session, fact_nps_response, fact_shipment, fact_payment
SELECT coalesce((SELECT active_users FROM mart_customer_kpi WHERE period_type = 'total')
                = (SELECT count(DISTINCT active_customer_key) FROM fact_web_session WHERE date_key BETWEEN 20240101 AND 20251031), FALSE) AS users_ok,
       coalesce((SELECT sessions FROM mart_customer_kpi WHERE period_type = 'total')
                = (SELECT count(*) FROM fact_web_session WHERE date_key BETWEEN 20240101 AND 20251031), FALSE) AS sessions_ok,
       coalesce((SELECT responses FROM mart_nps_kpi WHERE period_type = 'total' AND channel = 'all')
                = (SELECT count(*) FROM fact_nps_response WHERE date_key BETWEEN 20240101 AND 20251031), FALSE) AS nps_ok,
       NOT EXISTS (SELECT 1 FROM mart_nps_kpi AS k
                   WHERE k.responses IS DISTINCT FROM (SELECT sum(g.responses) FROM mart_nps_group AS g
                                                       WHERE g.period_type = k.period_type AND g.period = k.period AND g.channel = k.channel)) AS nps_groups_ok,
       coalesce((SELECT delivered_shipments FROM mart_delivery_kpi WHERE period_type = 'total' AND channel = 'all' AND province = 'all')
                = (SELECT count(*) FROM fact_shipment WHERE shipment_status = 'DELIVERED' AND delivered_date_key BETWEEN 20240101 AND 20251031), FALSE) AS deliveries_ok,
       coalesce((SELECT payments FROM mart_payment_kpi WHERE period_type = 'total' AND channel = 'all' AND payment_method = 'all')
                = (SELECT count(*) FROM fact_payment WHERE order_date_key BETWEEN 20240101 AND 20251031), FALSE) AS payments_ok
