-- Per seller and day, distinct addresses, events and orders of web order pulls.
SELECT ds, owner_id, count(DISTINCT dst_addr) AS addresses, count(DISTINCT event_id) AS events, count(DISTINCT order_id) AS orders
FROM order_events WHERE type = 'order_id' AND dest_type = 'IP' AND src_channel = 'PORTAL_WEB' AND ext_type = 'PORTAL_WEB_URL' AND owner_id IS NOT NULL GROUP BY ds, owner_id
