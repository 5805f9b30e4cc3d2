-- Sellers kept, gained and lost per address against the previous day.
WITH p AS (SELECT DISTINCT ds, dst_addr, owner_id FROM order_events WHERE type = 'order_id' AND dest_type = 'IP' AND src_channel = 'PORTAL_WEB' AND ext_type = 'PORTAL_WEB_URL' AND dst_addr IS NOT NULL AND owner_id IS NOT NULL),
y AS (SELECT strftime(strptime(ds, '%Y%m%d') + INTERVAL 1 DAY, '%Y%m%d') AS ds, dst_addr, owner_id FROM p),
days AS (SELECT DISTINCT ds FROM order_events WHERE ds > (SELECT min(ds) FROM order_events)),
b AS (SELECT coalesce(p.ds, y.ds) AS ds, coalesce(p.dst_addr, y.dst_addr) AS src_ip,
             p.owner_id IS NOT NULL AS t, y.owner_id IS NOT NULL AS yy
      FROM p FULL OUTER JOIN y ON p.ds = y.ds AND p.dst_addr = y.dst_addr AND p.owner_id = y.owner_id)
SELECT ds, src_ip, count(*) FILTER (WHERE t) AS owners_today, count(*) FILTER (WHERE t AND NOT yy) AS new_owners,
       count(*) FILTER (WHERE yy AND NOT t) AS lost_owners, count(*) FILTER (WHERE t AND yy) AS kept_owners
FROM b WHERE ds IN (SELECT ds FROM days) GROUP BY ds, src_ip
