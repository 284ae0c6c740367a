-- needs: mart_sales_kpi, mart_order_status, mart_sales_product, fact_sales_order, fact_sales_order_item
WITH t AS (SELECT * FROM mart_sales_kpi WHERE period_type = 'total' AND channel = 'all' AND province = 'all')
SELECT coalesce((SELECT sales_amount FROM t) = (SELECT sum(sales_amount) FROM fact_sales_order WHERE order_date_key BETWEEN 20240101 AND 20251031), FALSE) AS sales_ok,
       coalesce((SELECT sale_orders FROM t) = (SELECT sum(sale_count) FROM fact_sales_order WHERE order_date_key BETWEEN 20240101 AND 20251031), FALSE) AS orders_ok,
       coalesce((SELECT sum(sales_amount) FROM mart_sales_kpi WHERE period_type = 'month' AND channel = 'all' AND province = 'all') = (SELECT sales_amount FROM t), FALSE) AS months_ok,
       coalesce((SELECT sum(orders) FROM mart_order_status WHERE period_type = 'total' AND channel = 'all' AND province = 'all')
                = (SELECT count(*) FROM fact_sales_order WHERE order_date_key BETWEEN 20240101 AND 20251031), FALSE) AS status_ok,
       coalesce((SELECT sum(sales_line_amount) FROM mart_sales_product WHERE period_type = 'total' AND channel = 'all' AND province = 'all')
                = (SELECT sum(sales_line_total) FROM fact_sales_order_item WHERE order_date_key BETWEEN 20240101 AND 20251031), FALSE) AS products_ok
