-- needs: mart_sales_kpi
SELECT province, CAST(row_number() OVER (ORDER BY province <> 'all', province) AS INTEGER) AS sort_order
FROM (SELECT DISTINCT province FROM mart_sales_kpi)
