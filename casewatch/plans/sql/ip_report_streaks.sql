-- Consecutive days each address is in the traffic report, 20260902..20261015 (7-day peak window).
WITH s AS (SELECT src_ip, event_date, CASE WHEN regexp_full_match(trim(order_id_cnt_uv), '[0-9]+') THEN TRY_CAST(trim(order_id_cnt_uv) AS BIGINT) END AS v FROM ip_series),
tp AS (SELECT DISTINCT t.src_ip, t.event_date AS ds FROM s t WHERE t.event_date BETWEEN '20260902' AND '20261015'),
f AS (SELECT * FROM order_events WHERE type = 'order_id' AND dest_type = 'IP' AND src_channel = 'PORTAL_WEB' AND ext_type = 'PORTAL_WEB_URL'),
p AS (SELECT DISTINCT ds, dst_addr, owner_id FROM f),
nw AS (SELECT p.ds, p.dst_addr AS src_ip, count(DISTINCT p.owner_id) AS new_owner_cnt FROM p
       WHERE NOT EXISTS (SELECT 1 FROM p y WHERE y.ds = strftime(strptime(p.ds, '%Y%m%d') - INTERVAL 1 DAY, '%Y%m%d')
                         AND y.dst_addr = p.dst_addr AND y.owner_id = p.owner_id)
       GROUP BY p.ds, p.dst_addr),
j AS (SELECT d.ds, d.src_ip FROM ip_daily d JOIN tp ON d.src_ip = tp.src_ip AND d.ds = tp.ds
      LEFT JOIN nw ON d.src_ip = nw.src_ip AND d.ds = nw.ds
      WHERE d.ds BETWEEN '20260902' AND '20261015'
        AND (coalesce(d.order_id_cnt_uv >= 5000, false) OR coalesce(d.owner_id_cnt >= 800, false)
             OR coalesce(d.diff_owner_cnt >= 100, false) OR coalesce(nw.new_owner_cnt >= 50, false))),
x AS (SELECT DISTINCT ds, src_ip, date_diff('day', DATE '1970-01-01', strptime(ds, '%Y%m%d')::DATE) AS n FROM j),
i AS (SELECT *, n - row_number() OVER (PARTITION BY src_ip ORDER BY n) AS island FROM x)
SELECT ds, src_ip, CAST(row_number() OVER (PARTITION BY src_ip, island ORDER BY n) AS INTEGER) AS streak_days FROM i
