-- needs: fact_sales_order, fact_nps_response
WITH s AS (
    SELECT CASE channel_key WHEN 1 THEN 'ONLINE' WHEN 2 THEN 'OFFLINE' END AS channel,
           sum(sale_count) AS sc, count(*) FILTER (WHERE is_sale) AS sr, avg(ticket_amount) AS mt,
           sum(sales_amount) AS sa, sum(sales_net_amount) AS sn, coalesce(sum(tax_amount) FILTER (WHERE is_sale), 0) AS tx
    FROM fact_sales_order GROUP BY 1
),
n AS (
    SELECT CASE channel_key WHEN 1 THEN 'ONLINE' WHEN 2 THEN 'OFFLINE' END AS channel, count(*) AS r, avg(nps_points) AS mp,
           (sum(is_promoter) - sum(is_detractor)) * 100.0 / count(*) AS fp
    FROM fact_nps_response GROUP BY 1
)
SELECT s.channel,
       CASE WHEN sr > 0 THEN sc = sr END AS orders_ok,
       CASE WHEN sr > 0 THEN abs(mt - sa / sc) < 0.01 END AS ticket_ok,
       CASE WHEN sr > 0 THEN sn = sa - tx END AS net_ok,
       CASE WHEN n.r > 0 THEN abs(n.mp - n.fp) < 0.0001 END AS nps_ok
FROM s LEFT JOIN n ON n.channel = s.channel
