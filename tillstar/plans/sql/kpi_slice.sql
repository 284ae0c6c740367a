-- needs: mart_sales_kpi, mart_customer_kpi, mart_nps_kpi
SELECT k.period_type, k.period, k.channel, k.province, k.sales_amount AS gross_sales, k.sales_net_amount AS net_sales, k.sale_orders,
       k.ticket_amount AS ticket, k.ticket_net_amount AS ticket_net, c.active_users, n.nps
FROM mart_sales_kpi AS k
LEFT JOIN mart_customer_kpi AS c ON c.period_type = k.period_type AND c.period = k.period
LEFT JOIN mart_nps_kpi AS n ON n.period_type = k.period_type AND n.period = k.period AND n.channel = k.channel
