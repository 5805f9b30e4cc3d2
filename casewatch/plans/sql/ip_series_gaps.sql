-- Daily summaries without a series row for the same address and day.
SELECT d.src_ip, d.ds, d.order_id_cnt_uv FROM ip_daily d
WHERE NOT EXISTS (SELECT 1 FROM ip_series s WHERE s.src_ip = d.src_ip AND s.event_date = d.ds)
