-- needs: fact_sales_order, fact_sales_order_item
SELECT count(*) AS mismatched_orders FROM fact_sales_order AS f
WHERE f.subtotal IS DISTINCT FROM (SELECT sum(i.line_total) FROM fact_sales_order_item AS i WHERE i.order_id = f.order_id)
