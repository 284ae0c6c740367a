SELECT 'inactive_customers' AS rule, CAST(c.customer_id AS VARCHAR) AS offending_key FROM shopper AS c
WHERE c.status = 'I' AND (SELECT max(order_date) FROM sales_order AS o WHERE o.customer_id = c.customer_id) > TIMESTAMP '2025-07-02 23:59:59'
