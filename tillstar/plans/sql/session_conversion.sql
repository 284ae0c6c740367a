-- needs: orders_latest_state
WITH s AS (
  SELECT session_id, customer_id, started_at, ended_at, CASE WHEN source IN ('ads', 'direct', 'referral', 'organic') THEN source ELSE 'unknown' END AS source
  FROM (SELECT DISTINCT * FROM web_session)
), o AS (
  SELECT order_id, customer_id, order_date, total_amount, coalesce(status IN ('PAID', 'FULFILLED'), false) AS sale FROM orders_latest_state WHERE channel_id = 1
), linked AS (
  SELECT o.order_id, o.sale, o.total_amount, s.session_id, s.source
  FROM o LEFT JOIN s ON s.customer_id = o.customer_id AND s.started_at <= o.order_date AND (s.ended_at IS NULL OR o.order_date <= s.ended_at)
  QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY s.started_at DESC NULLS LAST, s.session_id DESC) = 1
), per AS (
  SELECT coalesce(source, 'none') AS source, count(DISTINCT session_id) FILTER (WHERE sale) AS converted, count(*) AS orders,
         count(*) FILTER (WHERE sale) AS sale_orders, sum(total_amount) FILTER (WHERE sale) AS amount
  FROM linked GROUP BY 1
), visits AS (SELECT source, count(*) AS sessions FROM s GROUP BY 1)
SELECT source, coalesce(sessions, 0) AS sessions, coalesce(converted, 0) AS converted_sessions,
       round(CAST(coalesce(converted, 0) AS DECIMAL(18,0)) * 10000 / sessions) / 10000 AS conversion,
       coalesce(orders, 0) AS orders, coalesce(sale_orders, 0) AS sale_orders, CAST(coalesce(amount, 0) AS DECIMAL(22,2)) AS sales_amount
FROM visits FULL JOIN per USING (source)
