WITH d AS (
    SELECT CAST(t.d AS DATE) AS date FROM range(DATE '2024-01-01', DATE '2025-11-01', INTERVAL 1 DAY) AS t(d)
),
f AS (
    SELECT date,
           (month(date), day(date)) IN ((1, 1), (5, 1), (12, 25)) AS is_holiday,
           isodow(date) <= 5 AND NOT (month(date), day(date)) IN ((1, 1), (5, 1), (12, 25)) AS is_business_day,
           isodow(date) <= 6 AND NOT (month(date), day(date)) IN ((1, 1), (5, 1), (12, 25)) AS is_store_day,
           isodow(date) = 2 AND (day(date) BETWEEN 8 AND 14 OR day(date) BETWEEN 22 AND 28) AS is_newsletter_day,
           date BETWEEN DATE '2024-05-13' AND DATE '2024-05-15' OR date BETWEEN DATE '2024-11-04' AND DATE '2024-11-06'
               OR date BETWEEN DATE '2025-05-12' AND DATE '2025-05-14' AS is_free_shipping_day
    FROM d
)
SELECT *, CAST(sum(CAST(is_business_day AS INTEGER)) OVER (ORDER BY date) AS INTEGER) AS business_day_index FROM f
