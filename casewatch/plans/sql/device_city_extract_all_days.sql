-- The device-city extract of product lbs for every day.
SELECT DISTINCT event_day, cuid, city FROM (SELECT event_day, cuid, substring(location_city, 1, length(location_city) - 1) AS city FROM device_locations
          WHERE event_product = 'lbs' AND cuid IS NOT NULL AND cuid <> '') t WHERE city IS NOT NULL AND city <> ''
