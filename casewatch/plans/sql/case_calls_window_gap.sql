-- Calls in neither the history (ds <= 20261007) nor the case window (from 20261008).
SELECT ds, strftime(gmt_create, '%Y%m%d') AS create_date, count(*) AS call_rows, count(DISTINCT order_id) AS orders
FROM case_calls
WHERE NOT (ds <= '20261007')
  AND NOT (ds >= '20261008' AND coalesce(gmt_create >= TIMESTAMP '2026-10-08 00:00:00', false))
GROUP BY ALL
