-- Per case day and seller (case rows from 20261008): case orders, those pulled by some address, and the addresses.
WITH c AS (SELECT DISTINCT strftime(gmt_create, '%Y%m%d') AS create_date, seller_id, order_id FROM case_calls
           WHERE ds >= '20261008' AND gmt_create >= TIMESTAMP '2026-10-08 00:00:00'
             AND seller_id IS NOT NULL AND order_id IS NOT NULL),
p AS (SELECT DISTINCT order_id, owner_id AS seller_id, dst_addr FROM order_events WHERE order_id IS NOT NULL AND owner_id IS NOT NULL)
SELECT c.create_date, c.seller_id, count(DISTINCT c.order_id) AS case_orders,
       count(DISTINCT CASE WHEN p.order_id IS NOT NULL THEN c.order_id END) AS pulled_orders,
       count(DISTINCT p.dst_addr) AS addresses
FROM c LEFT JOIN p ON c.order_id = p.order_id AND c.seller_id = p.seller_id
GROUP BY c.create_date, c.seller_id
