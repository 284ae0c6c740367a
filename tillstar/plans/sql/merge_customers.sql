-- needs: orders_latest_state
WITH a AS (SELECT *, lower(regexp_replace(email, '^[\s\x{A0}\x{2007}\x{202F}]+|[\s\x{A0}\x{2007}\x{202F}]+$', '', 'g')) AS e FROM shopper),
p AS (SELECT customer_id, created_at, min(customer_id) OVER (PARTITION BY e, CASE WHEN e = '' THEN customer_id END) AS person_id FROM a),
s AS (
  SELECT person_id, count(*) AS n, sum(total_amount) AS amount
  FROM orders_latest_state JOIN p USING (customer_id) WHERE status IN ('PAID', 'FULFILLED') GROUP BY person_id)
SELECT person_id, count(*) AS accounts, list(customer_id ORDER BY customer_id) AS customer_ids, min(created_at) AS first_created_at,
  coalesce(any_value(n), 0) AS sale_orders, coalesce(any_value(amount), 0) AS sales_amount
FROM p LEFT JOIN s USING (person_id) GROUP BY person_id
