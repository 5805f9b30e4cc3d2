-- Per address and day, sellers reached for the first time in the whole record.
WITH p AS (SELECT DISTINCT ds, dst_addr, owner_id FROM order_events WHERE type = 'order_id' AND dest_type = 'IP' AND src_channel = 'PORTAL_WEB' AND ext_type = 'PORTAL_WEB_URL' AND dst_addr IS NOT NULL AND owner_id IS NOT NULL),
f AS (SELECT dst_addr, owner_id, min(ds) AS ds FROM p GROUP BY dst_addr, owner_id)
SELECT ds, dst_addr AS src_ip, count(*) AS first_time_owners FROM f GROUP BY ds, dst_addr
