-- Likelihood (case rows from 20261008) times the seller's prior (history to 20261007), default prior 1.
WITH h AS (SELECT * FROM case_calls WHERE ds <= '20261007'),
hp AS (SELECT seller_id, appkey, count(DISTINCT order_id) AS n FROM h GROUP BY seller_id, appkey),
ht AS (SELECT seller_id, sum(n) AS tot FROM hp WHERE seller_id IS NOT NULL GROUP BY seller_id),
prior AS (SELECT hp.seller_id, hp.appkey, CASE WHEN ht.tot > 0 THEN (200000 * hp.n + ht.tot) // (2 * ht.tot) END AS pu
          FROM hp JOIN ht ON hp.seller_id = ht.seller_id),
c AS (SELECT *, strftime(gmt_create, '%Y%m%d') AS d FROM case_calls
      WHERE ds >= '20261008' AND gmt_create >= TIMESTAMP '2026-10-08 00:00:00'),
cp AS (SELECT d, seller_id, appkey, count(DISTINCT order_id) AS m FROM c GROUP BY d, seller_id, appkey),
ct AS (SELECT d, seller_id, sum(m) AS tot FROM cp WHERE seller_id IS NOT NULL GROUP BY d, seller_id),
nk AS (SELECT d, seller_id, max(seller_nick) AS seller_nick FROM c GROUP BY d, seller_id),
lk AS (SELECT cp.*, nk.seller_nick, CASE WHEN ct.tot > 0 THEN (200000 * cp.m + ct.tot) // (2 * ct.tot) END AS lu
       FROM cp JOIN nk ON cp.d = nk.d AND cp.seller_id IS NOT DISTINCT FROM nk.seller_id
       LEFT JOIN ct ON cp.d = ct.d AND cp.seller_id = ct.seller_id)
SELECT lk.d AS create_date, lk.seller_id, lk.seller_nick, lk.appkey AS case_appkey,
       CAST(lk.lu AS DOUBLE) / 100000 AS app_base_prob,
       CAST(coalesce(prior.pu, 100000) AS DOUBLE) / 100000 AS app_prior_prob,
       CAST((2000 * lk.lu * coalesce(prior.pu, 100000) + 10000000000) // 20000000000 AS DOUBLE) / 1000 AS s_bayes_app_prob
FROM lk LEFT JOIN prior ON lk.seller_id = prior.seller_id AND lk.appkey = prior.appkey
