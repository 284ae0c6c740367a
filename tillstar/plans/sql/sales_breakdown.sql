-- needs: fact_sales_order
SELECT ROUND_HALF(sum(subtotal) * 100, 100000000, 1) AS subtotal_m, ROUND_HALF(sum(tax_amount) * 100, 100000000, 1) AS tax_m,
       ROUND_HALF(sum(shipping_fee) * 100, 100000000, 1) AS shipping_m, ROUND_HALF(sum(sales_net_amount) * 100, 100000000, 1) AS net_sales_m,
       ROUND_HALF(sum(sales_amount) * 100, 100000000, 1) AS gross_sales_m
FROM fact_sales_order WHERE is_sale
