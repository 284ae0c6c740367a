-- needs: fact_nps_response
WITH c AS (
    SELECT lower(trim(regexp_replace(comment, '[\s\pZ]+', ' ', 'g'))) AS comment, count(*) AS responses
    FROM fact_nps_response
    WHERE channel_key = 1 AND date_key BETWEEN 20240701 AND 20240831 AND is_detractor = 1 AND has_comment
    GROUP BY 1
)
SELECT comment, responses, CAST(rank AS INTEGER) AS rank FROM (SELECT *, rank() OVER (ORDER BY responses DESC) AS rank FROM c) WHERE rank <= 10
