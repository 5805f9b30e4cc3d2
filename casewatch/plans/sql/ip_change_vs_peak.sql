-- Change on 20261010 against the peak over 20261003..20261009.
WITH s AS (SELECT src_ip, event_date, CASE WHEN regexp_full_match(trim(order_id_cnt_uv), '[0-9]+') THEN TRY_CAST(trim(order_id_cnt_uv) AS BIGINT) END AS v FROM ip_series),
p AS (SELECT src_ip, max(v) AS peak FROM s WHERE event_date >= '20261003' AND event_date < '20261010' GROUP BY src_ip),
tp AS (SELECT s.src_ip, s.event_date, s.v, coalesce(p.peak, 0) AS peak FROM s LEFT JOIN p ON s.src_ip = p.src_ip WHERE s.event_date = '20261010')
SELECT src_ip, event_date, v - peak AS diff_order_cnt_uv,
       CASE WHEN peak = 0 THEN '+∞' ELSE CAST(sign((v - peak)) * ((200 * abs((v - peak)) + peak) // (2 * peak)) AS VARCHAR) || '%' END AS diff_ratio FROM tp
