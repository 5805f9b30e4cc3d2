-- Pairs of apps sharing case orders.
WITH oa AS (SELECT DISTINCT order_id, appkey FROM case_calls WHERE appkey IS NOT NULL AND order_id IS NOT NULL),
pairs AS (SELECT a.appkey AS app_a, b.appkey AS app_b, a.order_id FROM oa a JOIN oa b ON a.order_id = b.order_id AND a.appkey < b.appkey),
os AS (SELECT DISTINCT order_id, seller_id FROM case_calls WHERE appkey IS NOT NULL AND order_id IS NOT NULL AND seller_id IS NOT NULL),
n AS (SELECT appkey, count(*) AS c FROM oa GROUP BY appkey)
SELECT p.app_a, p.app_b, count(DISTINCT p.order_id) AS shared_orders,
       count(DISTINCT os.seller_id) AS sellers, max(na.c) AS app_a_orders, max(nb.c) AS app_b_orders
FROM pairs p LEFT JOIN os ON p.order_id = os.order_id
JOIN n na ON na.appkey = p.app_a JOIN n nb ON nb.appkey = p.app_b
GROUP BY p.app_a, p.app_b
