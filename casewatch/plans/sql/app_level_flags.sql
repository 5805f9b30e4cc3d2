-- Apps reaching a level threshold on 20261008 in snapshot 20261010.
SELECT DISTINCT appkey, title FROM app_case_report
WHERE ds = '20261010' AND event_date = '20261008' AND appkey IS NOT NULL AND title IS NOT NULL
  AND (coalesce(total_seller_day >= 100, false) OR coalesce(TRY_CAST(trim(split_part(caseo_ratio, '%', 1)) AS DECIMAL(18,6)) >= 20, false))
