-- needs: fact_shipment, dim_province
WITH d AS (
    SELECT f.*, substr(CAST(f.delivered_date_key AS VARCHAR), 1, 4) || '-' || substr(CAST(f.delivered_date_key AS VARCHAR), 5, 2) AS ym,
           CASE f.channel_key WHEN 1 THEN 'ONLINE' WHEN 2 THEN 'OFFLINE' END AS channel, p.name AS province,
           CAST(f.days_order_to_door * 10 AS BIGINT) AS tenths
    FROM fact_shipment AS f LEFT JOIN dim_province AS p ON p.province_key = f.province_key
    WHERE f.shipment_status = 'DELIVERED' AND f.delivered_date_key BETWEEN 20240101 AND 20251031
),
per AS (
    SELECT 'total' AS period_type, 'all' AS period, * FROM d
    UNION ALL SELECT 'year', substr(ym, 1, 4), * FROM d
    UNION ALL SELECT 'month', ym, * FROM d
),
g AS (
    SELECT period_type, period,
           CASE WHEN grouping(channel) = 1 THEN 'all' ELSE channel END AS channel,
           CASE WHEN grouping(province) = 1 THEN 'all' ELSE province END AS province,
           count(*) AS delivered_shipments,
           ROUND_HALF(sum(hours_to_ship) * 10, count(hours_to_ship) * 10, 1) AS avg_hours_to_ship,
           ROUND_HALF(sum(days_to_deliver) * 10, count(days_to_deliver) * 10, 1) AS avg_days_to_deliver,
           ROUND_HALF(sum(days_order_to_door) * 10, count(days_order_to_door) * 10, 1) AS avg_days_order_to_door,
           list_sort(list(tenths) FILTER (WHERE tenths IS NOT NULL)) AS v,
           ROUND_HALF(count(*) FILTER (WHERE days_order_to_door > 7), count(*), 4) AS late_share
    FROM per GROUP BY period_type, period, CUBE (channel, province)
),
q AS (
    SELECT *, len(v) AS n, ((len(v) - 1) * 9) // 10 AS lo, ((len(v) - 1) * 9) % 10 AS r FROM g
)
SELECT period_type, period, channel, province, delivered_shipments, avg_hours_to_ship, avg_days_to_deliver, avg_days_order_to_door,
       CASE WHEN n > 0 THEN CAST(floor((v[lo + 1] * 10 + r * (v[lo + 1 + CASE WHEN r > 0 THEN 1 ELSE 0 END] - v[lo + 1])) / 10) AS BIGINT) * 0.1 END::DECIMAL(10,1)
           AS p90_days_order_to_door,
       late_share
FROM q
