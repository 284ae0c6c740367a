SELECT * FROM (VALUES (1, 'CASH', 'Cash'), (2, 'CARD', 'Card'), (3, 'TRANSFER', 'Bank transfer'), (4, 'GATEWAY', 'Payment gateway')) AS v(payment_method_key, method_code, description)
