-- needs: fact_sales_order
WITH m AS (
    SELECT s.*, o.order_date,
           date_diff('minute', o.order_date, s.shipped_at) AS m_ship,
           date_diff('minute', s.shipped_at, s.delivered_at) AS m_deliver,
           date_diff('minute', o.order_date, s.delivered_at) AS m_door
    FROM shipment AS s JOIN sales_order AS o ON o.order_id = s.order_id
)
SELECT m.shipment_id, m.order_id, f.order_date_key,
       CAST(strftime(m.shipped_at, '%Y%m%d') AS INTEGER) AS shipped_date_key,
       CAST(strftime(m.delivered_at, '%Y%m%d') AS INTEGER) AS delivered_date_key,
       f.channel_key, f.store_key, f.province_key, m.carrier, m.status AS shipment_status,
       CAST(sign(m_ship) * ((abs(m_ship) * 20 + 60) // 120) * 0.1 AS DECIMAL(10,1)) AS hours_to_ship,
       CAST(sign(m_deliver) * ((abs(m_deliver) * 20 + 1440) // 2880) * 0.1 AS DECIMAL(10,1)) AS days_to_deliver,
       CAST(sign(m_door) * ((abs(m_door) * 20 + 1440) // 2880) * 0.1 AS DECIMAL(10,1)) AS days_order_to_door
FROM m JOIN fact_sales_order AS f ON f.order_id = m.order_id
