-- needs: fact_nps_response
SELECT substr(CAST(date_key AS VARCHAR), 1, 4) || '-' || substr(CAST(date_key AS VARCHAR), 5, 2) AS year_month,
       CASE channel_key WHEN 1 THEN 'ONLINE' WHEN 2 THEN 'OFFLINE' END AS channel, count(*) AS responses,
       ROUND_HALF((sum(is_promoter) - sum(is_detractor)) * 100, count(*), 1) AS nps
FROM fact_nps_response WHERE date_key BETWEEN 20240101 AND 20251031 GROUP BY 1, 2
