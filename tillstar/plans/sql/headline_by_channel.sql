-- needs: mart_sales_kpi
SELECT channel, sales_amount, sales_net_amount, sale_orders, ticket_amount, ticket_net_amount, ticket_no_shipping
FROM mart_sales_kpi WHERE period_type = 'total' AND province = 'all'
