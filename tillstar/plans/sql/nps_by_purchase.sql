-- needs: orders_latest_state
WITH s AS (SELECT order_id, arg_min(struct_pack(d := delivered_at), shipment_id).d AS delivered_at, 1 AS shipped FROM shipment GROUP BY order_id),
p AS (
  SELECT o.customer_id, o.channel_id, o.order_id,
    CASE WHEN shipped IS NULL THEN order_date::DATE + 1 ELSE delivered_at::DATE + 7 END AS due,
    CASE WHEN shipped IS NULL THEN 'carried_out' WHEN round(date_diff('minute', order_date, delivered_at) / 1440, 1) > 7 THEN 'late' ELSE 'on_time' END AS delivery
  FROM orders_latest_state o LEFT JOIN s USING (order_id) WHERE status IN ('FULFILLED', 'REFUNDED')),
r AS (
  SELECT nps_id, any_value(n.channel_id) AS channel_id, any_value(score) AS score, arg_max(delivery, (due, order_id)) AS delivery
  FROM nps_response n LEFT JOIN p ON p.customer_id = n.customer_id AND p.channel_id = n.channel_id AND p.due <= n.responded_at::DATE
  GROUP BY nps_id)
SELECT channel_id, coalesce(delivery, 'unlinked') AS delivery, count(*) AS responses,
  ROUND_HALF(sum(CASE WHEN score >= 9 THEN 100 WHEN score <= 6 THEN -100 ELSE 0 END), count(*), 1) AS nps
FROM r GROUP BY ALL
