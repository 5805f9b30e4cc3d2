-- Daily quality counts of device fixes per product.
SELECT event_day, event_product, count(*) AS fixes,
       count(*) FILTER (WHERE cuid IS NULL) AS null_cuid,
       count(*) FILTER (WHERE cuid = '') AS empty_cuid,
       count(*) FILTER (WHERE location_city IS NULL) AS null_city,
       count(*) FILTER (WHERE location_city IS NOT NULL AND length(location_city) <= 1) AS blank_city,
       count(*) FILTER (WHERE cuid IS NOT NULL AND cuid <> '' AND length(location_city) > 1) AS kept
FROM device_locations GROUP BY event_day, event_product
