-- needs: fact_shipment
WITH d AS (
    SELECT substr(CAST(delivered_date_key AS VARCHAR), 1, 4) || '-' || substr(CAST(delivered_date_key AS VARCHAR), 5, 2) AS month,
           carrier, days_to_deliver, days_order_to_door
    FROM fact_shipment WHERE shipment_status = 'DELIVERED' AND delivered_date_key BETWEEN 20240101 AND 20251031
),
g AS (
    SELECT month, carrier, count(*) AS delivered,
           ROUND_HALF(sum(days_to_deliver) * 10, count(days_to_deliver) * 10, 1) AS avg_days_to_deliver,
           list_sort(list(CAST(days_to_deliver * 10 AS BIGINT)) FILTER (WHERE days_to_deliver IS NOT NULL)) AS v,
           ROUND_HALF(count(*) FILTER (WHERE days_order_to_door > 7), count(*), 4) AS late_share
    FROM d GROUP BY 1, 2
),
q AS (SELECT *, len(v) AS n, ((len(v) - 1) * 9) // 10 AS lo, ((len(v) - 1) * 9) % 10 AS r FROM g)
SELECT month, carrier, delivered, avg_days_to_deliver,
       CASE WHEN n > 0 THEN CAST(floor((v[lo + 1] * 10 + r * (v[lo + 1 + CASE WHEN r > 0 THEN 1 ELSE 0 END] - v[lo + 1])) / 10) AS BIGINT) * 0.1 END::DECIMAL(10,1) AS p90_days_to_deliver,
       late_share
FROM q
