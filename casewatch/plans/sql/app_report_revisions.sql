-- Event-day counts that changed between consecutive daily snapshots.
WITH c AS (SELECT ds, event_date, appkey, title, max(appkey_total_order_day) AS cnt FROM app_case_report
           WHERE appkey IS NOT NULL AND title IS NOT NULL GROUP BY ds, event_date, appkey, title)
SELECT n.ds, n.event_date, n.appkey, n.title, p.cnt AS prev_cnt, n.cnt AS new_cnt
FROM c n JOIN c p ON p.ds = strftime(strptime(n.ds, '%Y%m%d') - INTERVAL 1 DAY, '%Y%m%d')
  AND p.event_date = n.event_date AND p.appkey = n.appkey AND p.title = n.title
WHERE n.cnt IS NOT NULL AND p.cnt IS NOT NULL AND n.cnt <> p.cnt
