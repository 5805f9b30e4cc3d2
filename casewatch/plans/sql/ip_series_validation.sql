-- Quarantined series rows whose count is missing or not plain digits.
WITH c AS (SELECT *, CASE
    WHEN order_id_cnt_uv IS NULL THEN 'null'
    WHEN order_id_cnt_uv = '' THEN 'empty'
    WHEN regexp_full_match(order_id_cnt_uv, ' +[0-9]+ *') OR regexp_full_match(order_id_cnt_uv, ' *[0-9]+ +') THEN 'padded'
    WHEN regexp_full_match(order_id_cnt_uv, '0[0-9]+') THEN 'leading_zero'
    WHEN NOT regexp_full_match(order_id_cnt_uv, '[0-9]+') THEN 'not_numeric' END AS reason FROM ip_series)
SELECT * FROM c WHERE reason IS NOT NULL
