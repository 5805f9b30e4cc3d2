-- Per-(seller, app) distinct case orders and priors after every case call has arrived.
WITH pair AS (SELECT seller_id, appkey, count(DISTINCT order_id) AS app_so_cnt FROM case_calls
              WHERE seller_id IS NOT NULL  GROUP BY seller_id, appkey),
t AS (SELECT seller_id, sum(app_so_cnt) AS total_call FROM pair GROUP BY seller_id)
SELECT p.seller_id, p.appkey, p.app_so_cnt, CAST(t.total_call AS BIGINT) AS total_call,
       CAST(CASE WHEN t.total_call > 0 THEN (200000 * p.app_so_cnt + t.total_call) // (2 * t.total_call) END AS DOUBLE) / 100000 AS app_prior_prob
FROM pair p JOIN t ON p.seller_id = t.seller_id
