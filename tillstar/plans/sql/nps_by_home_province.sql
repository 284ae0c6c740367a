-- needs: fact_nps_response, dim_customer
SELECT c.province_name AS province, count(*) AS responses, ROUND_HALF(sum(n.nps_points), count(*), 1) AS nps
FROM fact_nps_response AS n JOIN dim_customer AS c ON c.customer_key = n.customer_key WHERE n.channel_key = 1 GROUP BY 1
