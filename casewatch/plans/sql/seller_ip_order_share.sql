-- Each address's share of a seller's pulled orders.
WITH p AS (SELECT owner_id, dst_addr, count(DISTINCT order_id) AS order_cnt FROM order_events
           WHERE type = 'order_id' AND owner_id IS NOT NULL AND dst_addr IS NOT NULL AND order_id IS NOT NULL
           GROUP BY owner_id, dst_addr),
t AS (SELECT owner_id, sum(order_cnt) AS owner_total FROM p GROUP BY owner_id)
SELECT p.owner_id, p.dst_addr, p.order_cnt, CAST(t.owner_total AS BIGINT) AS owner_total,
       CAST((200000 * p.order_cnt + t.owner_total) // (2 * t.owner_total) AS DOUBLE) / 100000 AS ip_share
FROM p JOIN t ON p.owner_id = t.owner_id
