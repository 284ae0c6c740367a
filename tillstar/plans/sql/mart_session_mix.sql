-- needs: sessions_in_calendar
WITH labelled AS (
    SELECT period_type, period, 'source' AS breakdown,
           CASE traffic_source_key WHEN 1 THEN 'ads' WHEN 2 THEN 'direct' WHEN 3 THEN 'referral' WHEN 4 THEN 'organic' ELSE 'unknown' END AS label
    FROM sessions_in_calendar
    UNION ALL
    SELECT period_type, period, 'device',
           CASE device_key WHEN 1 THEN 'desktop' WHEN 2 THEN 'mobile' WHEN 3 THEN 'tablet' ELSE 'unknown' END
    FROM sessions_in_calendar
),
g AS (SELECT period_type, period, breakdown, label, count(*) AS sessions FROM labelled GROUP BY ALL)
SELECT period_type, period, breakdown, label, sessions,
       ROUND_HALF(sessions, sum(sessions) OVER (PARTITION BY period_type, period, breakdown), 4) AS share
FROM g
