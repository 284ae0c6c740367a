SELECT 'unique:shopper.email' AS rule, coalesce(email, 'NULL') AS offending_key FROM shopper GROUP BY email HAVING count(*) > 1
UNION ALL SELECT 'unique:product.sku', coalesce(sku, 'NULL') FROM product GROUP BY sku HAVING count(*) > 1
UNION ALL SELECT 'unique:province.code', coalesce(code, 'NULL') FROM province GROUP BY code HAVING count(*) > 1
