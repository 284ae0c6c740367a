-- needs: fact_web_session
WITH g AS (SELECT CASE device_key WHEN 1 THEN 'desktop' WHEN 2 THEN 'mobile' WHEN 3 THEN 'tablet' ELSE 'unknown' END AS device, count(*) AS sessions FROM fact_web_session GROUP BY 1)
SELECT device, sessions, ROUND_HALF(100 * sessions, sum(sessions) OVER (), 1) AS pct FROM g
