-- Per day, the ten addresses pulling the most orders, ties kept.
WITH d AS (SELECT DISTINCT ds, src_ip, order_id_cnt_uv FROM ip_daily WHERE order_id_cnt_uv IS NOT NULL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY ds ORDER BY order_id_cnt_uv DESC) AS INTEGER) AS pull_rank FROM d)
SELECT * FROM r WHERE pull_rank <= 10
