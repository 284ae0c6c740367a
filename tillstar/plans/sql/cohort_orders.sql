-- needs: fact_sales_order, dim_customer
WITH c AS (SELECT customer_key, cohort_month FROM dim_customer WHERE customer_key <> -1 AND cohort_month IS NOT NULL),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM c GROUP BY 1),
o AS (
    SELECT f.customer_key, c.cohort_month,
           (f.order_date_key // 10000) * 12 + (f.order_date_key // 100) % 100
               - (CAST(substr(c.cohort_month, 1, 4) AS INTEGER) * 12 + CAST(substr(c.cohort_month, 6, 2) AS INTEGER)) AS months_since_signup,
           f.sales_amount
    FROM fact_sales_order AS f JOIN c ON c.customer_key = f.customer_key
    WHERE f.is_sale AND f.order_date_key BETWEEN 20240101 AND 20251031
)
SELECT o.cohort_month, CAST(months_since_signup AS INTEGER) AS months_since_signup, s.cohort_customers,
       count(DISTINCT o.customer_key) AS buyers, count(*) AS sale_orders, sum(o.sales_amount) AS sales_amount,
       ROUND_HALF(count(DISTINCT o.customer_key), s.cohort_customers, 4) AS buyer_share
FROM o JOIN sizes AS s USING (cohort_month)
GROUP BY o.cohort_month, months_since_signup, s.cohort_customers
