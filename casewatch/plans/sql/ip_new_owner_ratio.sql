-- New sellers as a share of sellers covered, for every daily summary row of 20261010.
WITH f AS (SELECT * FROM order_events WHERE type = 'order_id' AND dest_type = 'IP' AND src_channel = 'PORTAL_WEB' AND ext_type = 'PORTAL_WEB_URL'),
t AS (SELECT DISTINCT dst_addr, owner_id FROM f WHERE ds = '20261010'),
y AS (SELECT DISTINCT dst_addr, owner_id FROM f WHERE ds = '20261009'),
nw AS (SELECT t.dst_addr AS src_ip, count(DISTINCT t.owner_id) AS new_owner_cnt FROM t
       WHERE NOT EXISTS (SELECT 1 FROM y WHERE y.dst_addr = t.dst_addr AND y.owner_id = t.owner_id)
       GROUP BY t.dst_addr)
SELECT d.src_ip, d.owner_id_cnt, nw.new_owner_cnt,
       CASE WHEN d.owner_id_cnt = 0 OR nw.new_owner_cnt IS NULL THEN 'MISS_OWNER_INFO'
            WHEN d.owner_id_cnt <> 0 AND nw.new_owner_cnt IS NOT NULL THEN CAST(sign(nw.new_owner_cnt) * ((200 * abs(nw.new_owner_cnt) + d.owner_id_cnt) // (2 * d.owner_id_cnt)) AS VARCHAR) || '%' END AS new_owner_ratio
FROM ip_daily d LEFT JOIN nw ON d.src_ip = nw.src_ip WHERE d.ds = '20261010'
