-- Calls and orders per load day by days between order creation and load.
SELECT ds, CAST(date_diff('day', CAST(gmt_create AS DATE), strptime(ds, '%Y%m%d')::DATE) AS INTEGER) AS lag_days,
       count(*) AS call_rows, count(DISTINCT order_id) AS orders
FROM case_calls GROUP BY ALL
