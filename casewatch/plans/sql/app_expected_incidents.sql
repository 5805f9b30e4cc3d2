-- Per case day and app: sellers, summed posteriors and top-suspect counts.
WITH h AS (SELECT * FROM case_calls WHERE ds <= '20261007'),
hp AS (SELECT seller_id, appkey, count(DISTINCT order_id) AS n FROM h GROUP BY seller_id, appkey),
ht AS (SELECT seller_id, sum(n) AS tot FROM hp WHERE seller_id IS NOT NULL GROUP BY seller_id),
prior AS (SELECT hp.seller_id, hp.appkey, CASE WHEN ht.tot > 0 THEN (200000 * hp.n + ht.tot) // (2 * ht.tot) END AS pu
          FROM hp JOIN ht ON hp.seller_id = ht.seller_id),
c AS (SELECT *, strftime(gmt_create, '%Y%m%d') AS d FROM case_calls
      WHERE ds >= '20261008' AND gmt_create >= TIMESTAMP '2026-10-08 00:00:00' AND seller_id IS NOT NULL),
cp AS (SELECT d, seller_id, appkey, count(DISTINCT order_id) AS m FROM c GROUP BY d, seller_id, appkey),
ct AS (SELECT d, seller_id, sum(m) AS tot FROM cp GROUP BY d, seller_id),
nk AS (SELECT d, seller_id, max(seller_nick) AS seller_nick FROM c GROUP BY d, seller_id),
lk AS (SELECT cp.*, nk.seller_nick, CASE WHEN ct.tot > 0 THEN (200000 * cp.m + ct.tot) // (2 * ct.tot) END AS lu
       FROM cp JOIN ct ON cp.d = ct.d AND cp.seller_id = ct.seller_id JOIN nk ON cp.d = nk.d AND cp.seller_id = nk.seller_id),
sc AS (SELECT lk.*, (2000 * lk.lu * coalesce(prior.pu, 100000) + 10000000000) // 20000000000 AS su
       FROM lk LEFT JOIN prior ON lk.seller_id = prior.seller_id AND lk.appkey = prior.appkey),
ev AS (SELECT d, seller_id, sum(su) AS eu FROM sc GROUP BY d, seller_id),
post AS (SELECT sc.d AS event_date, sc.seller_id, sc.appkey,
       CASE WHEN ev.eu <> 0 THEN (2000 * sc.su + ev.eu) // (2 * ev.eu) END AS pu
FROM sc JOIN ev ON sc.d = ev.d AND sc.seller_id = ev.seller_id),
best AS (SELECT event_date, seller_id, max(pu) AS top, count(*) AS n_apps FROM post GROUP BY event_date, seller_id)
SELECT p.event_date, p.appkey, count(*) AS case_sellers,
       CAST(coalesce(sum(p.pu), 0) AS DOUBLE) / 1000 AS expected_cases,
       count(*) FILTER (WHERE p.pu = b.top) AS top_suspect_sellers
FROM post p JOIN best b ON p.event_date = b.event_date AND p.seller_id = b.seller_id
GROUP BY p.event_date, p.appkey
