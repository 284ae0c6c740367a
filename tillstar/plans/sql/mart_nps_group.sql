-- needs: mart_nps_kpi
SELECT period_type, period, channel, 'Promoter' AS nps_group, 1 AS sort_order, promoters AS responses, ROUND_HALF(promoters, responses, 4) AS share FROM mart_nps_kpi
UNION ALL
SELECT period_type, period, channel, 'Passive', 2, passives, ROUND_HALF(passives, responses, 4) FROM mart_nps_kpi
UNION ALL
SELECT period_type, period, channel, 'Detractor', 3, detractors, ROUND_HALF(detractors, responses, 4) FROM mart_nps_kpi
