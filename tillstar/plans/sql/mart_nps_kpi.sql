-- needs: nps_in_calendar
SELECT period_type, period, CASE WHEN grouping(channel) = 1 THEN 'all' ELSE channel END AS channel,
       count(*) AS responses, sum(is_promoter) AS promoters, sum(is_passive) AS passives, sum(is_detractor) AS detractors,
       ROUND_HALF(sum(is_promoter), count(*), 4) AS promoter_share,
       ROUND_HALF(sum(is_detractor), count(*), 4) AS detractor_share,
       ROUND_HALF(sum(nps_points), count(*), 1) AS nps
FROM nps_in_calendar GROUP BY period_type, period, ROLLUP (channel)
