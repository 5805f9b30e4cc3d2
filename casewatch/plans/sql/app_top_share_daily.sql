-- Per snapshot and event day, the five largest shares, ties kept.
WITH s AS (SELECT DISTINCT ds, event_date, appkey, title, TRY_CAST(trim(split_part(caseo_ratio, '%', 1)) AS DECIMAL(18,6)) AS share FROM app_case_report),
r AS (SELECT *, rank() OVER (PARTITION BY ds, event_date ORDER BY share DESC) AS share_rank FROM s WHERE share IS NOT NULL)
SELECT ds, event_date, appkey, title, CAST(share AS DOUBLE) AS share, CAST(share_rank AS INTEGER) AS share_rank FROM r WHERE share_rank <= 5
