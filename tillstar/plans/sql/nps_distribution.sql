-- needs: fact_nps_response
WITH g AS (SELECT CASE channel_key WHEN 1 THEN 'ONLINE' WHEN 2 THEN 'OFFLINE' END AS channel, nps_group, count(*) AS responses FROM fact_nps_response GROUP BY 1, 2)
SELECT channel, nps_group, responses, ROUND_HALF(100 * responses, sum(responses) OVER (PARTITION BY channel), 1) AS pct FROM g
