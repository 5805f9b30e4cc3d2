-- Addresses in the 20261010 report (window from 20261003) absent from the 20261009 report (window from 20261002).
WITH s AS (SELECT src_ip, event_date, CASE WHEN regexp_full_match(trim(order_id_cnt_uv), '[0-9]+') THEN TRY_CAST(trim(order_id_cnt_uv) AS BIGINT) END AS v FROM ip_series),
tp AS (SELECT t.src_ip, t.event_date AS ds, t.v,
              coalesce((SELECT max(h.v) FROM s h WHERE h.src_ip = t.src_ip
                        AND h.event_date >= strftime(strptime(t.event_date, '%Y%m%d') - INTERVAL 7 DAY, '%Y%m%d')
                        AND h.event_date < t.event_date), 0) AS peak
       FROM s t WHERE t.event_date BETWEEN '20261009' AND '20261010'),
ch AS (SELECT src_ip, ds, v - peak AS diff_order_cnt_uv,
              CASE WHEN peak = 0 THEN '+∞' ELSE CAST(sign((v - peak)) * ((200 * abs((v - peak)) + peak) // (2 * peak)) AS VARCHAR) || '%' END AS diff_ratio FROM tp),
f AS (SELECT * FROM order_events WHERE type = 'order_id' AND dest_type = 'IP' AND src_channel = 'PORTAL_WEB' AND ext_type = 'PORTAL_WEB_URL'),
p AS (SELECT DISTINCT ds, dst_addr, owner_id FROM f),
nw AS (SELECT p.ds, p.dst_addr AS src_ip, count(DISTINCT p.owner_id) AS new_owner_cnt FROM p
       WHERE NOT EXISTS (SELECT 1 FROM p y WHERE y.ds = strftime(strptime(p.ds, '%Y%m%d') - INTERVAL 1 DAY, '%Y%m%d')
                         AND y.dst_addr = p.dst_addr AND y.owner_id = p.owner_id)
       GROUP BY p.ds, p.dst_addr),
j AS (SELECT d.*, ch.diff_order_cnt_uv, ch.diff_ratio, nw.new_owner_cnt FROM ip_daily d
      JOIN ch ON d.src_ip = ch.src_ip AND d.ds = ch.ds
      LEFT JOIN nw ON d.src_ip = nw.src_ip AND d.ds = nw.ds
      WHERE d.ds BETWEEN '20261009' AND '20261010'),
rep AS (SELECT ds, CAST(ds AS BIGINT) AS event_date, src_ip, city, order_id_cnt_uv, owner_id_cnt, new_owner_cnt,
               CASE WHEN owner_id_cnt = 0 OR new_owner_cnt IS NULL THEN 'MISS_OWNER_INFO'
                    WHEN owner_id_cnt <> 0 AND new_owner_cnt IS NOT NULL THEN CAST(sign(new_owner_cnt) * ((200 * abs(new_owner_cnt) + owner_id_cnt) // (2 * owner_id_cnt)) AS VARCHAR) || '%' END AS new_owner_ratio,
               diff_owner_cnt, max_order_url, diff_order_cnt_uv, diff_ratio
        FROM j WHERE coalesce(order_id_cnt_uv >= 5000, false) OR coalesce(owner_id_cnt >= 800, false)
           OR coalesce(diff_owner_cnt >= 100, false) OR coalesce(new_owner_cnt >= 50, false)),
t AS (SELECT * FROM rep WHERE ds = '20261010'),
y AS (SELECT DISTINCT src_ip FROM rep WHERE ds = '20261009')
SELECT src_ip, max(order_id_cnt_uv) AS order_id_cnt_uv, max(new_owner_cnt) AS new_owner_cnt,
       first(diff_ratio ORDER BY order_id_cnt_uv DESC NULLS LAST, diff_ratio DESC NULLS LAST) AS diff_ratio
FROM t WHERE src_ip NOT IN (SELECT src_ip FROM y) GROUP BY src_ip
