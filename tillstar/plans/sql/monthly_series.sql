-- needs: mart_sales_kpi, mart_dim_period
SELECT p.period AS month,
       max(k.sales_amount) FILTER (WHERE k.channel = 'ONLINE') AS online_sales,
       max(k.sales_amount) FILTER (WHERE k.channel = 'OFFLINE') AS offline_sales,
       max(k.sales_amount) FILTER (WHERE k.channel = 'all') AS total_sales,
       TRUE AS in_selection
FROM mart_dim_period AS p
LEFT JOIN mart_sales_kpi AS k ON k.period_type = 'month' AND k.period = p.period AND k.province = 'all'
WHERE p.period_type = 'month'
GROUP BY p.period
