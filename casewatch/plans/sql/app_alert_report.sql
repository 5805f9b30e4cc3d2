-- Snapshot 20261010 rows of watched apps, minus the first-party app 21000000.
WITH s AS (SELECT ds, appkey, title, event_date, TRY_CAST(trim(split_part(caseo_ratio, '%', 1)) AS DECIMAL(18,6)) AS share
           FROM app_case_report WHERE appkey IS NOT NULL AND title IS NOT NULL),
b AS (SELECT * FROM s WHERE event_date = strftime(strptime(ds, '%Y%m%d') - INTERVAL 2 DAY, '%Y%m%d') AND share >= 15),
a AS (SELECT * FROM s WHERE event_date = strftime(strptime(ds, '%Y%m%d') - INTERVAL 1 DAY, '%Y%m%d') AND share >= 15),
g AS (SELECT b.ds, b.appkey, b.title, CAST(a.share * 1000000 AS HUGEINT) - CAST(b.share * 1000000 AS HUGEINT) AS diff,
             CAST(b.share * 1000000 AS HUGEINT) AS base
      FROM b JOIN a ON a.ds = b.ds AND a.appkey = b.appkey AND a.title = b.title),
growth AS (SELECT ds, appkey, title, max(CAST(sign(diff) * ((200 * abs(diff) + base) // (2 * base)) AS DOUBLE) / 100) AS raise_ratio
           FROM g GROUP BY ds, appkey, title HAVING max(sign(diff) * ((200 * abs(diff) + base) // (2 * base))) >= 20),
level AS (SELECT DISTINCT ds, appkey, title FROM app_case_report
          WHERE event_date = strftime(strptime(ds, '%Y%m%d') - INTERVAL 2 DAY, '%Y%m%d') AND appkey IS NOT NULL AND title IS NOT NULL
            AND (coalesce(total_seller_day >= 100, false) OR coalesce(TRY_CAST(trim(split_part(caseo_ratio, '%', 1)) AS DECIMAL(18,6)) >= 20, false))),
watch AS (SELECT coalesce(l.ds, g.ds) AS ds, coalesce(l.appkey, g.appkey) AS appkey, coalesce(l.title, g.title) AS title,
                 l.appkey IS NOT NULL AS by_level, g.appkey IS NOT NULL AS by_growth
          FROM level l FULL OUTER JOIN growth g ON l.ds = g.ds AND l.appkey = g.appkey AND l.title = g.title)
SELECT r.event_date, r.appkey, r.title, r.appkey_total_order_day, r.total_order_day, r.caseo_ratio, r.total_seller_day, r.earliest_call_time, r.avg_call_time, r.median_call_time FROM app_case_report r
WHERE r.ds = '20261010' AND r.appkey <> '21000000'
  AND EXISTS (SELECT 1 FROM watch w WHERE w.ds = r.ds AND w.appkey = r.appkey AND w.title = r.title)
