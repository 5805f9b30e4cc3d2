-- Historical distinct case orders per (seller, app), the seller's summed total and true distinct orders.
WITH h AS (SELECT * FROM case_calls WHERE ds <= '20261007' AND seller_id IS NOT NULL),
pair AS (SELECT seller_id, appkey, count(DISTINCT order_id) AS app_so_cnt FROM h GROUP BY seller_id, appkey),
tot AS (SELECT seller_id, sum(app_so_cnt) AS total_call FROM pair GROUP BY seller_id),
so AS (SELECT seller_id, count(DISTINCT order_id) AS seller_orders FROM h GROUP BY seller_id)
SELECT p.seller_id, p.appkey, p.app_so_cnt, CAST(t.total_call AS BIGINT) AS total_call, so.seller_orders
FROM pair p JOIN tot t ON p.seller_id = t.seller_id JOIN so ON p.seller_id = so.seller_id
