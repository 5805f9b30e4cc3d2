-- Quarantined report rows with the first reason that applies.
WITH c AS (
  SELECT *, CASE
    WHEN appkey IS NULL OR title IS NULL THEN 'null_key'
    WHEN caseo_ratio IS NULL OR NOT regexp_full_match(caseo_ratio, '[0-9]+(\.[0-9]+)?%') THEN 'bad_ratio'
    WHEN appkey_total_order_day IS NULL OR total_order_day IS NULL OR total_order_day <= 0
         OR appkey_total_order_day > total_order_day THEN 'bad_counts'
    WHEN CAST(split_part(caseo_ratio, '%', 1) AS DECIMAL(18,6)) * 100
         <> sign(appkey_total_order_day) * ((200 * abs(appkey_total_order_day) * 100 + total_order_day) // (2 * total_order_day))
         THEN 'ratio_mismatch' END AS reason
  FROM app_case_report)
SELECT * FROM c WHERE reason IS NOT NULL
