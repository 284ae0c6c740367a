-- needs: orders_latest_state
WITH l AS (
  SELECT DISTINCT order_id, product_id FROM sales_order_item JOIN product USING (product_id)
  WHERE order_id IN (SELECT order_id FROM orders_latest_state WHERE status IN ('PAID', 'FULFILLED'))),
c AS (SELECT product_id, count(*) AS n FROM l GROUP BY product_id),
t AS (SELECT count(DISTINCT order_id) AS n FROM l),
g AS (SELECT a.product_id AS pa, b.product_id AS pb, count(*) AS n FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT pa AS product_a, pb AS product_b, g.n AS baskets_together, g.n / t.n AS support, g.n / ca.n AS confidence_a_to_b, g.n / cb.n AS confidence_b_to_a,
  (g.n / t.n) / ((ca.n / t.n) * (cb.n / t.n)) AS lift
FROM g, t, c ca, c cb WHERE ca.product_id = pa AND cb.product_id = pb
