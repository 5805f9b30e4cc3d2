-- Quarantined daily summaries with the first reason that applies.
WITH v AS (SELECT src_ip, ds, count(*) AS versions FROM (SELECT DISTINCT * FROM ip_daily) GROUP BY src_ip, ds),
c AS (SELECT d.*, CASE
        WHEN d.order_id_cnt_uv IS NULL OR d.owner_id_cnt IS NULL OR d.diff_owner_cnt IS NULL THEN 'null_count'
        WHEN d.order_id_cnt_uv < 0 OR d.owner_id_cnt < 0 OR d.diff_owner_cnt < 0 THEN 'negative_count'
        WHEN d.owner_id_cnt > d.order_id_cnt_uv THEN 'owners_exceed_orders'
        WHEN d.diff_owner_cnt > d.order_id_cnt_uv THEN 'mismatch_exceeds_orders'
        WHEN v.versions > 1 THEN 'conflicting_copy' END AS reason
      FROM ip_daily d JOIN v ON d.src_ip = v.src_ip AND d.ds = v.ds)
SELECT * FROM c WHERE reason IS NOT NULL
