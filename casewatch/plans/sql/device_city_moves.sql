-- Devices in a city today they were not in yesterday, among devices located on both days.
WITH c AS (SELECT DISTINCT event_day, cuid, city FROM (SELECT event_day, cuid, substring(location_city, 1, length(location_city) - 1) AS city FROM device_locations
          WHERE event_product = 'lbs' AND cuid IS NOT NULL AND cuid <> '') t WHERE city IS NOT NULL AND city <> ''),
y AS (SELECT strftime(strptime(event_day, '%Y%m%d') + INTERVAL 1 DAY, '%Y%m%d') AS event_day, cuid, city FROM c),
ys AS (SELECT event_day, cuid, list_sort(list(city)) AS from_cities FROM y GROUP BY event_day, cuid)
SELECT c.event_day, c.cuid, c.city, ys.from_cities FROM c JOIN ys ON c.event_day = ys.event_day AND c.cuid = ys.cuid
WHERE NOT EXISTS (SELECT 1 FROM y WHERE y.event_day = c.event_day AND y.cuid = c.cuid AND y.city = c.city)
