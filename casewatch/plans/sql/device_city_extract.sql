-- Distinct (device, city) of 20261010 and product lbs, the city's last character cut.
SELECT DISTINCT cuid, city FROM (
  SELECT cuid, substring(location_city, 1, length(location_city) - 1) AS city FROM device_locations
  WHERE event_day = '20261010' AND event_product = 'lbs' AND cuid IS NOT NULL AND cuid <> '') t
WHERE city IS NOT NULL AND city <> ''
