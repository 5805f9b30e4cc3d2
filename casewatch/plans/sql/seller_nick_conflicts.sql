-- Sellers with two or more distinct nicknames.
SELECT seller_id, count(DISTINCT seller_nick) AS nick_count, list_sort(list(DISTINCT seller_nick)) AS nicks,
       min(ds) AS first_ds, max(ds) AS last_ds
FROM case_calls WHERE seller_id IS NOT NULL AND seller_nick IS NOT NULL
GROUP BY seller_id HAVING count(DISTINCT seller_nick) >= 2
