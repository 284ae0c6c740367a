-- needs: sessions_in_calendar
SELECT period_type, period, count(DISTINCT active_customer_key) AS active_users, count(*) AS sessions,
       count(*) FILTER (WHERE is_logged_in) AS logged_sessions,
       ROUND_HALF(count(*) FILTER (WHERE is_logged_in), count(*), 4) AS logged_share
FROM sessions_in_calendar GROUP BY period_type, period
