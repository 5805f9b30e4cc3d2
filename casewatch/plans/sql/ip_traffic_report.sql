-- The traffic report of 20261010 (peak window from 20261003).
WITH s AS (SELECT src_ip, event_date, CASE WHEN regexp_full_match(trim(order_id_cnt_uv), '[0-9]+') THEN TRY_CAST(trim(order_id_cnt_uv) AS BIGINT) END AS v FROM ip_series),
p AS (SELECT src_ip, max(v) AS peak FROM s WHERE event_date >= '20261003' AND event_date < '20261010' GROUP BY src_ip),
tp AS (SELECT s.src_ip, s.event_date, s.v, coalesce(p.peak, 0) AS peak FROM s LEFT JOIN p ON s.src_ip = p.src_ip WHERE s.event_date = '20261010'), f AS (SELECT * FROM order_events WHERE type = 'order_id' AND dest_type = 'IP' AND src_channel = 'PORTAL_WEB' AND ext_type = 'PORTAL_WEB_URL'),
t AS (SELECT DISTINCT dst_addr, owner_id FROM f WHERE ds = '20261010'),
y AS (SELECT DISTINCT dst_addr, owner_id FROM f WHERE ds = '20261009'),
nw AS (SELECT t.dst_addr AS src_ip, count(DISTINCT t.owner_id) AS new_owner_cnt FROM t
       WHERE NOT EXISTS (SELECT 1 FROM y WHERE y.dst_addr = t.dst_addr AND y.owner_id = t.owner_id)
       GROUP BY t.dst_addr),
ch AS (SELECT src_ip, event_date, v - peak AS diff_order_cnt_uv,
              CASE WHEN peak = 0 THEN '+∞' ELSE CAST(sign((v - peak)) * ((200 * abs((v - peak)) + peak) // (2 * peak)) AS VARCHAR) || '%' END AS diff_ratio FROM tp),
j AS (SELECT d.*, ch.diff_order_cnt_uv, ch.diff_ratio, nw.new_owner_cnt FROM ip_daily d
      JOIN ch ON d.src_ip = ch.src_ip AND d.ds = ch.event_date
      LEFT JOIN nw ON d.src_ip = nw.src_ip WHERE d.ds = '20261010')
SELECT CAST(ds AS BIGINT) AS event_date, src_ip, city, order_id_cnt_uv, owner_id_cnt, new_owner_cnt,
       CASE WHEN owner_id_cnt = 0 OR new_owner_cnt IS NULL THEN 'MISS_OWNER_INFO'
            WHEN owner_id_cnt <> 0 AND new_owner_cnt IS NOT NULL THEN CAST(sign(new_owner_cnt) * ((200 * abs(new_owner_cnt) + owner_id_cnt) // (2 * owner_id_cnt)) AS VARCHAR) || '%' END AS new_owner_ratio,
       diff_owner_cnt, max_order_url, diff_order_cnt_uv, diff_ratio
FROM j WHERE coalesce(order_id_cnt_uv >= 5000, false) OR coalesce(owner_id_cnt >= 800, false)
   OR coalesce(diff_owner_cnt >= 100, false) OR coalesce(new_owner_cnt >= 50, false)
