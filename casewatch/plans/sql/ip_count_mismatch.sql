-- Address-days whose summary count and series value disagree.
WITH s AS (SELECT src_ip, event_date, CASE WHEN regexp_full_match(trim(order_id_cnt_uv), '[0-9]+') THEN TRY_CAST(trim(order_id_cnt_uv) AS BIGINT) END AS v FROM ip_series)
SELECT DISTINCT d.src_ip, d.ds, d.order_id_cnt_uv AS daily_cnt, s.v AS series_cnt
FROM ip_daily d JOIN s ON d.src_ip = s.src_ip AND d.ds = s.event_date
WHERE d.order_id_cnt_uv IS NOT NULL AND s.v IS NOT NULL AND d.order_id_cnt_uv <> s.v
