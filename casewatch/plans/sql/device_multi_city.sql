-- Devices in two or more cities on one day (product lbs).
SELECT event_day, cuid, count(DISTINCT city) AS city_count, list_sort(list(DISTINCT city)) AS cities
FROM (SELECT event_day, cuid, substring(location_city, 1, length(location_city) - 1) AS city FROM device_locations
          WHERE event_product = 'lbs' AND cuid IS NOT NULL AND cuid <> '') t WHERE city IS NOT NULL AND city <> '' GROUP BY event_day, cuid HAVING count(DISTINCT city) >= 2
