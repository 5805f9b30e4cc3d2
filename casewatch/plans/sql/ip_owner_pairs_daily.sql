-- Daily distinct (address, seller) pairs of web order pulls.
SELECT ds, dst_addr AS src_ip, owner_id, count(DISTINCT event_id) AS events, count(DISTINCT order_id) AS orders
FROM order_events WHERE type = 'order_id' AND dest_type = 'IP' AND src_channel = 'PORTAL_WEB' AND ext_type = 'PORTAL_WEB_URL' GROUP BY ds, dst_addr, owner_id
