WITH s AS (SELECT DISTINCT ON (session_id) session_id, customer_id, started_at FROM web_session)
SELECT strftime(started_at, '%Y-%m') AS month, count(*) AS sessions, count(customer_id) AS logged_sessions, count(DISTINCT customer_id) AS active_users
FROM s GROUP BY 1
