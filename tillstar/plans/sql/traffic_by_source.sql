-- needs: fact_web_session
SELECT CASE traffic_source_key WHEN 1 THEN 'ads' WHEN 2 THEN 'direct' WHEN 3 THEN 'referral' WHEN 4 THEN 'organic' ELSE 'unknown' END AS source,
       count(*) AS sessions, ROUND_HALF(100 * count(*) FILTER (WHERE is_logged_in), count(*), 1) AS logged_pct,
       ROUND_HALF(sum(duration_seconds), count(duration_seconds) * 60, 1) AS avg_minutes
FROM fact_web_session GROUP BY 1
