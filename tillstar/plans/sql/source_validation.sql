-- needs: dq_address_single_owner, dq_channel_rules, dq_domain, dq_foreign_key, dq_inactive_customers, dq_line_amounts, dq_nps_after_purchase, dq_order_amounts, dq_order_in_session, dq_order_payment_shipment, dq_payment_rules, dq_primary_key, dq_shipment_rules, dq_shipping_fee, dq_state_combination, dq_store_hours, dq_time_rules, dq_unique, dq_value_checks
WITH v AS (
    SELECT * FROM dq_address_single_owner
UNION ALL SELECT * FROM dq_channel_rules
UNION ALL SELECT * FROM dq_domain
UNION ALL SELECT * FROM dq_foreign_key
UNION ALL SELECT * FROM dq_inactive_customers
UNION ALL SELECT * FROM dq_line_amounts
UNION ALL SELECT * FROM dq_nps_after_purchase
UNION ALL SELECT * FROM dq_order_amounts
UNION ALL SELECT * FROM dq_order_in_session
UNION ALL SELECT * FROM dq_order_payment_shipment
UNION ALL SELECT * FROM dq_payment_rules
UNION ALL SELECT * FROM dq_primary_key
UNION ALL SELECT * FROM dq_shipment_rules
UNION ALL SELECT * FROM dq_shipping_fee
UNION ALL SELECT * FROM dq_state_combination
UNION ALL SELECT * FROM dq_store_hours
UNION ALL SELECT * FROM dq_time_rules
UNION ALL SELECT * FROM dq_unique
UNION ALL SELECT * FROM dq_value_checks
),
rules AS (SELECT * FROM (VALUES
    ('pk:province.province_id', 0),
    ('pk:product_category.category_id', 1),
    ('pk:product.product_id', 2),
    ('pk:store.store_id', 3),
    ('pk:shopper.customer_id', 4),
    ('pk:address.address_id', 5),
    ('pk:sales_order.order_id', 6),
    ('pk:sales_order_item.order_item_id', 7),
    ('pk:payment.payment_id', 8),
    ('pk:shipment.shipment_id', 9),
    ('pk:web_session.session_id', 10),
    ('pk:nps_response.nps_id', 11),
    ('fk:address.province_id', 12),
    ('fk:store.address_id', 13),
    ('fk:product.category_id', 14),
    ('fk:product_category.parent_id', 15),
    ('fk:sales_order.customer_id', 16),
    ('fk:sales_order.store_id', 17),
    ('fk:sales_order.billing_address_id', 18),
    ('fk:sales_order.shipping_address_id', 19),
    ('fk:sales_order.channel_id', 20),
    ('fk:sales_order_item.order_id', 21),
    ('fk:sales_order_item.product_id', 22),
    ('fk:payment.order_id', 23),
    ('fk:shipment.order_id', 24),
    ('fk:web_session.customer_id', 25),
    ('fk:nps_response.customer_id', 26),
    ('fk:nps_response.channel_id', 27),
    ('domain:shopper.status', 28),
    ('domain:product.status', 29),
    ('domain:sales_order.status', 30),
    ('domain:sales_order.currency_code', 31),
    ('domain:address.country_code', 32),
    ('domain:payment.method', 33),
    ('domain:payment.status', 34),
    ('domain:shipment.status', 35),
    ('unique:shopper.email', 36),
    ('unique:product.sku', 37),
    ('unique:province.code', 38),
    ('score_range', 39),
    ('positive_quantity', 40),
    ('ascii_email', 41),
    ('line_total', 42),
    ('list_price', 43),
    ('one_line_per_product', 44),
    ('order_has_items', 45),
    ('subtotal', 46),
    ('tax', 47),
    ('order_total', 48),
    ('store_channel', 49),
    ('carry_out', 50),
    ('online_not_to_store', 51),
    ('method_by_channel', 52),
    ('shipping_fee', 53),
    ('one_payment', 54),
    ('max_one_shipment', 55),
    ('payment_amount', 56),
    ('state_combination', 57),
    ('paid_online_ships', 58),
    ('payment_fields', 59),
    ('paid_after_order', 60),
    ('store_paid_at_once', 61),
    ('shipment_fields', 62),
    ('after_cutoff:shopper.created_at', 63),
    ('after_cutoff:address.created_at', 64),
    ('after_cutoff:sales_order.order_date', 65),
    ('after_cutoff:payment.paid_at', 66),
    ('after_cutoff:shipment.shipped_at', 67),
    ('after_cutoff:shipment.delivered_at', 68),
    ('after_cutoff:web_session.started_at', 69),
    ('after_cutoff:web_session.ended_at', 70),
    ('after_cutoff:nps_response.responded_at', 71),
    ('order_in_period', 72),
    ('order_after_signup', 73),
    ('address_before_order', 74),
    ('session_after_signup', 75),
    ('session_order', 76),
    ('store_hours', 77),
    ('address_single_owner', 78),
    ('order_in_session', 79),
    ('nps_after_purchase', 80),
    ('inactive_customers', 81)
) AS r(rule, o)),
c AS (SELECT rule, count(*) AS n, list_slice(list_sort(list(offending_key)), 1, 5) AS samples FROM v GROUP BY rule)
SELECT rules.rule, coalesce(c.n, 0) = 0 AS passed, coalesce(c.n, 0) AS violations, coalesce(c.samples, CAST([] AS VARCHAR[])) AS samples
FROM rules LEFT JOIN c ON c.rule = rules.rule
