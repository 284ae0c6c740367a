WITH so AS (SELECT * FROM sales_order WHERE status IN ('PAID', 'FULFILLED')),
s AS (SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS sale_orders, sum(total_amount) AS sales_amount FROM so GROUP BY 1),
w AS (SELECT strftime(started_at, '%Y-%m') AS month, count(DISTINCT customer_id) AS customers, count(*) FILTER (WHERE customer_id IS NULL) AS anonymous_sessions FROM web_session GROUP BY 1),
n AS (SELECT strftime(responded_at, '%Y-%m') AS month, (count(*) FILTER (WHERE score >= 9) - count(*) FILTER (WHERE score <= 6)) * 100.0 / count(*) AS nps FROM nps_response GROUP BY 1),
l AS (
    SELECT strftime(so.order_date, '%Y-%m') AS month, p.name, sum(i.line_total) AS s
    FROM sales_order_item AS i JOIN so ON so.order_id = i.order_id JOIN product AS p ON p.product_id = i.product_id GROUP BY 1, 2
),
t AS (SELECT month, arg_min(name, (-s, name)) AS top_product FROM l GROUP BY 1),
m AS (SELECT month FROM s UNION SELECT month FROM n)
SELECT m.month, coalesce(s.sale_orders, 0) AS sale_orders, CAST(coalesce(s.sales_amount, 0) AS DECIMAL(22,2)) AS sales_amount,
       coalesce(s.sales_amount / s.sale_orders, 0) AS ticket_amount, coalesce(w.customers, 0) AS customers,
       coalesce(w.anonymous_sessions, 0) AS anonymous_sessions, coalesce(n.nps, 0) AS nps, coalesce(t.top_product, '-') AS top_product
FROM m LEFT JOIN s USING (month) LEFT JOIN w USING (month) LEFT JOIN n USING (month) LEFT JOIN t USING (month)
