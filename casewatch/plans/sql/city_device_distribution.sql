-- Distinct located devices per day and city (product lbs).
SELECT event_day, city, count(DISTINCT cuid) AS devices FROM (SELECT event_day, cuid, substring(location_city, 1, length(location_city) - 1) AS city FROM device_locations
          WHERE event_product = 'lbs' AND cuid IS NOT NULL AND cuid <> '') t WHERE city IS NOT NULL AND city <> '' GROUP BY event_day, city
