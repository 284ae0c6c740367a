SELECT status, count(*) AS orders, sum(total_amount) AS total_amount FROM sales_order GROUP BY status
