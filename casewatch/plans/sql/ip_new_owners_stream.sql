-- For every day of web order pulls, new sellers per address against the day before.
WITH f AS (SELECT * FROM order_events WHERE type = 'order_id' AND dest_type = 'IP' AND src_channel = 'PORTAL_WEB' AND ext_type = 'PORTAL_WEB_URL'),
p AS (SELECT DISTINCT ds, dst_addr, owner_id FROM f)
SELECT p.ds, p.dst_addr AS src_ip, count(DISTINCT p.owner_id) AS new_owner_cnt FROM p
WHERE NOT EXISTS (SELECT 1 FROM p y WHERE y.ds = strftime(strptime(p.ds, '%Y%m%d') - INTERVAL 1 DAY, '%Y%m%d')
                  AND y.dst_addr = p.dst_addr AND y.owner_id = p.owner_id)
GROUP BY p.ds, p.dst_addr
