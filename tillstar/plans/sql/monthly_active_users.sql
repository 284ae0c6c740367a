-- needs: fact_web_session
SELECT substr(CAST(date_key AS VARCHAR), 1, 4) || '-' || substr(CAST(date_key AS VARCHAR), 5, 2) AS year_month,
       count(DISTINCT customer_key) FILTER (WHERE is_logged_in) AS active_users, count(*) AS sessions,
       ROUND_HALF(100 * count(*) FILTER (WHERE is_logged_in), count(*), 1) AS logged_pct
FROM fact_web_session WHERE date_key BETWEEN 20240101 AND 20251031 GROUP BY 1
