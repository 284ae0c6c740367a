-- needs: fact_web_session
SELECT count(DISTINCT active_customer_key) AS identified_customers,
       count(*) FILTER (WHERE active_customer_key IS NULL) AS anonymous_sessions,
       count(DISTINCT active_customer_key) + count(*) FILTER (WHERE active_customer_key IS NULL) AS combined
FROM fact_web_session
