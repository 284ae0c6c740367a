-- needs: fact_payment
SELECT CASE payment_method_key WHEN 1 THEN 'CASH' WHEN 2 THEN 'CARD' WHEN 3 THEN 'TRANSFER' WHEN 4 THEN 'GATEWAY' END AS payment_method,
       count(*) AS payments, ROUND_HALF(100 * count(*) FILTER (WHERE payment_status = 'FAILED'), count(*), 1) AS failed_pct
FROM fact_payment GROUP BY 1
