-- Case-window apps (from 20261008) that never called the seller's orders in history (to 20261007).
WITH c AS (SELECT *, strftime(gmt_create, '%Y%m%d') AS d FROM case_calls
           WHERE ds >= '20261008' AND gmt_create >= TIMESTAMP '2026-10-08 00:00:00' AND seller_id IS NOT NULL),
g AS (SELECT d, seller_id, appkey, count(DISTINCT order_id) AS case_orders FROM c GROUP BY d, seller_id, appkey)
SELECT d AS create_date, seller_id, appkey, case_orders FROM g
WHERE NOT EXISTS (SELECT 1 FROM case_calls h WHERE h.ds <= '20261007' AND h.seller_id = g.seller_id AND h.appkey = g.appkey)
