WITH r AS (
    SELECT *, CASE status WHEN 'REFUNDED' THEN 4 WHEN 'FULFILLED' THEN 3 WHEN 'CANCELLED' THEN 3 WHEN 'PAID' THEN 2 WHEN 'CREATED' THEN 1 ELSE 0 END AS rk
    FROM sales_order
)
SELECT order_id, customer_id, channel_id, store_id, order_date, billing_address_id, shipping_address_id, status, currency_code,
       subtotal, tax_amount, shipping_fee, total_amount
FROM r QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY rk DESC, order_date DESC, total_amount DESC) = 1
