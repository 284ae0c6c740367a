-- needs: fact_payment
WITH p AS (
    SELECT f.*, substr(CAST(f.order_date_key AS VARCHAR), 1, 4) || '-' || substr(CAST(f.order_date_key AS VARCHAR), 5, 2) AS ym,
           CASE f.channel_key WHEN 1 THEN 'ONLINE' WHEN 2 THEN 'OFFLINE' END AS channel,
           CASE f.payment_method_key WHEN 1 THEN 'CASH' WHEN 2 THEN 'CARD' WHEN 3 THEN 'TRANSFER' WHEN 4 THEN 'GATEWAY' END AS payment_method
    FROM fact_payment AS f WHERE f.order_date_key BETWEEN 20240101 AND 20251031
),
per AS (
    SELECT 'total' AS period_type, 'all' AS period, * FROM p
    UNION ALL SELECT 'year', substr(ym, 1, 4), * FROM p
    UNION ALL SELECT 'month', ym, * FROM p
)
SELECT period_type, period,
       CASE WHEN grouping(channel) = 1 THEN 'all' ELSE channel END AS channel,
       CASE WHEN grouping(payment_method) = 1 THEN 'all' ELSE payment_method END AS payment_method,
       count(*) AS payments, count(*) FILTER (WHERE payment_status = 'PAID') AS paid,
       count(*) FILTER (WHERE payment_status = 'FAILED') AS failed,
       ROUND_HALF(count(*) FILTER (WHERE payment_status = 'FAILED'), count(*), 4) AS failed_share
FROM per GROUP BY period_type, period, CUBE (channel, payment_method)
