-- Per case day and seller, each app's share of the day's case orders (case rows from 20261008).
WITH c AS (SELECT *, strftime(gmt_create, '%Y%m%d') AS d FROM case_calls
           WHERE ds >= '20261008' AND gmt_create >= TIMESTAMP '2026-10-08 00:00:00'),
cp AS (SELECT d, seller_id, appkey, count(DISTINCT order_id) AS app_order_cnt FROM c GROUP BY d, seller_id, appkey),
ct AS (SELECT d, seller_id, sum(app_order_cnt) AS tot FROM cp WHERE seller_id IS NOT NULL GROUP BY d, seller_id),
nk AS (SELECT d, seller_id, max(seller_nick) AS seller_nick FROM c GROUP BY d, seller_id)
SELECT cp.d AS create_date, cp.seller_id, nk.seller_nick, cp.appkey, cp.app_order_cnt,
       CAST(ct.tot AS BIGINT) AS seller_order_sum,
       CAST(CASE WHEN ct.tot > 0 THEN (200000 * cp.app_order_cnt + ct.tot) // (2 * ct.tot) END AS DOUBLE) / 100000 AS app_base_prob
FROM cp
JOIN nk ON cp.d = nk.d AND cp.seller_id IS NOT DISTINCT FROM nk.seller_id
LEFT JOIN ct ON cp.d = ct.d AND cp.seller_id = ct.seller_id
