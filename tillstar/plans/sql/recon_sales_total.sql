-- needs: fact_sales_order
SELECT coalesce((SELECT sum(sales_amount) FROM fact_sales_order), 0) AS warehouse_sales,
       coalesce((SELECT sum(total_amount) FROM sales_order WHERE status IN ('PAID', 'FULFILLED')), 0) AS source_sales
