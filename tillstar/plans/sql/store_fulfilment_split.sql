SELECT o.store_id, count(*) AS orders, count(*) FILTER (WHERE o.shipping_address_id = s.address_id) AS carry_out,
       count(*) FILTER (WHERE o.shipping_address_id IS DISTINCT FROM s.address_id) AS delivered_home,
       count(*) FILTER (WHERE o.shipping_address_id = s.address_id) / count(*) AS carry_out_share
FROM sales_order AS o JOIN store AS s ON s.store_id = o.store_id WHERE o.channel_id = 2 GROUP BY 1
