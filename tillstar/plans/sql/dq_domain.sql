SELECT 'domain:shopper.status' AS rule, CAST(customer_id AS VARCHAR) AS offending_key FROM shopper WHERE status IS NULL OR status NOT IN ('A', 'I')
UNION ALL SELECT 'domain:product.status', CAST(product_id AS VARCHAR) FROM product WHERE status IS NULL OR status NOT IN ('A', 'I')
UNION ALL SELECT 'domain:sales_order.status', CAST(order_id AS VARCHAR) FROM sales_order WHERE status IS NULL OR status NOT IN ('CREATED', 'PAID', 'FULFILLED', 'CANCELLED', 'REFUNDED')
UNION ALL SELECT 'domain:sales_order.currency_code', CAST(order_id AS VARCHAR) FROM sales_order WHERE currency_code IS NULL OR currency_code NOT IN ('ARS')
UNION ALL SELECT 'domain:address.country_code', CAST(address_id AS VARCHAR) FROM address WHERE country_code IS NULL OR country_code NOT IN ('AR')
UNION ALL SELECT 'domain:payment.method', CAST(payment_id AS VARCHAR) FROM payment WHERE method IS NULL OR method NOT IN ('CASH', 'CARD', 'TRANSFER', 'GATEWAY')
UNION ALL SELECT 'domain:payment.status', CAST(payment_id AS VARCHAR) FROM payment WHERE status IS NULL OR status NOT IN ('PENDING', 'PAID', 'FAILED', 'REFUNDED')
UNION ALL SELECT 'domain:shipment.status', CAST(shipment_id AS VARCHAR) FROM shipment WHERE status IS NULL OR status NOT IN ('READY', 'SHIPPED', 'DELIVERED', 'CANCELLED')
