-- needs: fact_sales_order
WITH st AS (SELECT * FROM (VALUES (1, 'CREATED'), (2, 'PAID'), (3, 'FULFILLED'), (4, 'CANCELLED'), (5, 'REFUNDED')) AS v(k, code)),
g AS (SELECT st.code AS status_code, count(*) AS orders, sum(total_amount) AS a FROM fact_sales_order AS f JOIN st ON st.k = f.order_status_key GROUP BY 1)
SELECT status_code, orders, ROUND_HALF(a * 100, 100000000, 2) AS amount_m, ROUND_HALF(100 * orders, sum(orders) OVER (), 1) AS orders_pct FROM g
