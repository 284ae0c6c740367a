-- needs: order_facts_in_calendar
WITH st AS (SELECT * FROM (VALUES (1, 'CREATED', 'Created', FALSE), (2, 'PAID', 'Paid', TRUE), (3, 'FULFILLED', 'Fulfilled', TRUE),
                                  (4, 'CANCELLED', 'Cancelled', FALSE), (5, 'REFUNDED', 'Refunded', FALSE)) AS v(k, code, label, sale))
SELECT period_type, period,
       CASE WHEN grouping(channel) = 1 THEN 'all' ELSE channel END AS channel,
       CASE WHEN grouping(province) = 1 THEN 'all' ELSE province END AS province,
       st.code AS status_code, st.label AS status_description, st.sale AS is_sale,
       count(*) AS orders, sum(total_amount) AS total_amount
FROM order_facts_in_calendar AS o JOIN st ON st.k = o.order_status_key
GROUP BY period_type, period, st.code, st.label, st.sale, CUBE (channel, province)
