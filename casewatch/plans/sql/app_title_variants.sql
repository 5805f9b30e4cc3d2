-- Apps seen under two or more exact titles.
SELECT appkey, count(DISTINCT title) AS title_count, list_sort(list(DISTINCT title)) AS titles
FROM case_calls WHERE appkey IS NOT NULL AND title IS NOT NULL
GROUP BY appkey HAVING count(DISTINCT title) >= 2
