-- Rows per day of each source table.
SELECT 'case_calls' AS table_name, ds AS day, count(*) AS row_count FROM case_calls GROUP BY ds
UNION ALL SELECT 'app_case_report', ds, count(*) FROM app_case_report GROUP BY ds
UNION ALL SELECT 'ip_daily', ds, count(*) FROM ip_daily GROUP BY ds
UNION ALL SELECT 'ip_series', event_date, count(*) FROM ip_series GROUP BY event_date
UNION ALL SELECT 'order_events', ds, count(*) FROM order_events GROUP BY ds
UNION ALL SELECT 'device_locations', event_day, count(*) FROM device_locations GROUP BY event_day
