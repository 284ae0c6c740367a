WITH lines AS (
    SELECT i.order_id, sum(i.quantity * p.list_price - i.discount_amount) AS s
    FROM sales_order_item AS i JOIN product AS p ON p.product_id = i.product_id GROUP BY 1
),
o AS (
    SELECT order_id, max(channel_id) AS channel_id, max(store_id) AS store_id, max(shipping_address_id) AS shipping_address_id, min(order_date) AS order_date
    FROM sales_order GROUP BY 1
),
t AS (SELECT * FROM (VALUES (1, 1200), (2, 1500), (3, 1500), (4, 1800), (5, 1800), (6, 2400)) AS v(province_id, fee)),
x AS (
    SELECT o.*, CAST(coalesce(l.s, 0) AS DECIMAL(22,2)) AS subtotal, s.address_id AS store_addr, t.fee AS tariff
    FROM o LEFT JOIN lines AS l ON l.order_id = o.order_id
    LEFT JOIN store AS s ON s.store_id = o.store_id
    LEFT JOIN address AS a ON a.address_id = o.shipping_address_id
    LEFT JOIN t ON t.province_id = a.province_id
),
y AS (
    SELECT order_id, subtotal, round(subtotal * 0.21, 2) AS tax_amount,
           CAST(CASE WHEN (channel_id = 2 AND coalesce(shipping_address_id = store_addr, FALSE))
                       OR (channel_id = 1 AND (CAST(order_date AS DATE) BETWEEN DATE '2024-05-13' AND DATE '2024-05-15'
                                               OR CAST(order_date AS DATE) BETWEEN DATE '2024-11-04' AND DATE '2024-11-06'
                                               OR CAST(order_date AS DATE) BETWEEN DATE '2025-05-12' AND DATE '2025-05-14'))
                       OR subtotal >= 45000 THEN 0 ELSE coalesce(tariff, 0) END AS DECIMAL(12,2)) AS shipping_fee
    FROM x
)
SELECT order_id, subtotal, tax_amount, shipping_fee, subtotal + tax_amount + shipping_fee AS total_amount FROM y
