-- Daily summaries of 20261010 reaching any volume minimum.
SELECT * FROM ip_daily WHERE ds = '20261010'
  AND (coalesce(order_id_cnt_uv >= 5000, false) OR coalesce(owner_id_cnt >= 800, false) OR coalesce(diff_owner_cnt >= 100, false))
