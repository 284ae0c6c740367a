-- needs: fact_nps_response, fact_shipment
WITH n AS (
    SELECT substr(CAST(date_key AS VARCHAR), 1, 4) || '-' || substr(CAST(date_key AS VARCHAR), 5, 2) AS month, count(*) AS responses,
           ROUND_HALF((sum(is_promoter) - sum(is_detractor)) * 100, count(*), 1) AS nps_online
    FROM fact_nps_response WHERE channel_key = 1 AND date_key BETWEEN 20240101 AND 20251031 GROUP BY 1
),
d AS (
    SELECT substr(CAST(delivered_date_key AS VARCHAR), 1, 4) || '-' || substr(CAST(delivered_date_key AS VARCHAR), 5, 2) AS month, count(*) AS delivered,
           ROUND_HALF(sum(days_to_deliver) * 10, count(days_to_deliver) * 10, 1) AS avg_days_to_deliver
    FROM fact_shipment WHERE shipment_status = 'DELIVERED' AND delivered_date_key BETWEEN 20240101 AND 20251031 GROUP BY 1
)
SELECT n.month, n.responses, n.nps_online, d.delivered, d.avg_days_to_deliver FROM n LEFT JOIN d USING (month)
