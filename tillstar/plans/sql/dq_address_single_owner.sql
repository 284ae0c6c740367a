WITH uses AS (
    SELECT customer_id, billing_address_id AS address_id FROM sales_order
    UNION ALL SELECT customer_id, shipping_address_id FROM sales_order
)
SELECT 'address_single_owner' AS rule, CAST(address_id AS VARCHAR) AS offending_key FROM uses
WHERE address_id IS NOT NULL AND address_id NOT IN (SELECT address_id FROM store WHERE address_id IS NOT NULL)
GROUP BY address_id HAVING count(DISTINCT customer_id) > 1
