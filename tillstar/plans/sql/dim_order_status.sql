SELECT * FROM (VALUES (1, 'CREATED', 'Created', FALSE), (2, 'PAID', 'Paid', TRUE), (3, 'FULFILLED', 'Fulfilled', TRUE),
                      (4, 'CANCELLED', 'Cancelled', FALSE), (5, 'REFUNDED', 'Refunded', FALSE)) AS v(order_status_key, status_code, description, is_sale)
