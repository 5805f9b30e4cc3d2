-- For each (event day, app), the distinct rows of the latest snapshot holding it.
WITH m AS (SELECT event_date, appkey, title, max(ds) AS mds FROM app_case_report GROUP BY event_date, appkey, title)
SELECT DISTINCT r.* FROM app_case_report r
JOIN m ON r.event_date = m.event_date AND r.appkey IS NOT DISTINCT FROM m.appkey
      AND r.title IS NOT DISTINCT FROM m.title AND r.ds = m.mds
