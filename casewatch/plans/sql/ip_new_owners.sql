-- Sellers pulled by each address on 20261010 over the web channel but not on 20261009.
WITH f AS (SELECT * FROM order_events WHERE type = 'order_id' AND dest_type = 'IP' AND src_channel = 'PORTAL_WEB' AND ext_type = 'PORTAL_WEB_URL'),
t AS (SELECT DISTINCT dst_addr, owner_id FROM f WHERE ds = '20261010'),
y AS (SELECT DISTINCT dst_addr, owner_id FROM f WHERE ds = '20261009'),
nw AS (SELECT t.dst_addr AS src_ip, count(DISTINCT t.owner_id) AS new_owner_cnt FROM t
       WHERE NOT EXISTS (SELECT 1 FROM y WHERE y.dst_addr = t.dst_addr AND y.owner_id = t.owner_id)
       GROUP BY t.dst_addr)
SELECT src_ip, new_owner_cnt FROM nw
