-- (address, seller) pairs pulled on 20261010 but not on 20261009, with their orders.
WITH f AS (SELECT * FROM order_events WHERE type = 'order_id' AND dest_type = 'IP' AND src_channel = 'PORTAL_WEB' AND ext_type = 'PORTAL_WEB_URL' AND dst_addr IS NOT NULL AND owner_id IS NOT NULL)
SELECT t.dst_addr AS src_ip, t.owner_id, count(DISTINCT t.order_id) AS orders FROM f t
WHERE t.ds = '20261010' AND NOT EXISTS (SELECT 1 FROM f y WHERE y.ds = '20261009' AND y.dst_addr = t.dst_addr AND y.owner_id = t.owner_id)
GROUP BY t.dst_addr, t.owner_id
