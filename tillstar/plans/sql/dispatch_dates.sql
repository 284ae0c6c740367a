WITH days AS (
    SELECT CAST(t.d AS DATE) AS day FROM range(DATE '2023-06-01', DATE '2027-01-01', INTERVAL 1 DAY) AS t(d)
),
b AS (
    SELECT day, row_number() OVER (ORDER BY day) AS idx FROM days
    WHERE isodow(day) <= 5 AND NOT (month(day), day(day)) IN ((1, 1), (5, 1), (12, 25))
),
p AS (
    SELECT payment_id, order_id, CAST(paid_at AS DATE) AS d, hour(paid_at) AS h FROM payment WHERE paid_at IS NOT NULL
),
x AS (
    SELECT p.payment_id, p.order_id,
           CASE WHEN h < 13 AND p.d IN (SELECT day FROM b) THEN p.d ELSE (SELECT min(day) FROM b WHERE b.day > p.d) END AS dispatch_date
    FROM p
)
SELECT x.payment_id, x.order_id, x.dispatch_date, b2.day AS due_date
FROM x JOIN b AS b1 ON b1.day = x.dispatch_date JOIN b AS b2 ON b2.idx = b1.idx + 3
