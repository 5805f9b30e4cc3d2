-- Each app's share of a seller's historical case orders (history: ds <= 20261007; run 20261010).
WITH h AS (SELECT * FROM case_calls WHERE ds <= '20261007'),
pair AS (SELECT seller_id, appkey, count(DISTINCT order_id) AS n FROM h GROUP BY seller_id, appkey),
seller AS (SELECT seller_id, max(seller_nick) AS seller_nick FROM h GROUP BY seller_id),
total AS (SELECT seller_id, sum(n) AS tot FROM pair WHERE seller_id IS NOT NULL GROUP BY seller_id)
SELECT '20261009' AS event_date, p.seller_id, s.seller_nick, p.appkey,
       CAST(CASE WHEN t.tot > 0 THEN (200000 * p.n + t.tot) // (2 * t.tot) END AS DOUBLE) / 100000 AS app_prior_prob
FROM pair p
JOIN seller s ON p.seller_id IS NOT DISTINCT FROM s.seller_id
LEFT JOIN total t ON p.seller_id = t.seller_id
