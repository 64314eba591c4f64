SELECT route_id, count(DISTINCT trip_id) AS active_trips
FROM newest_trips
WHERE route_id IS NOT NULL
GROUP BY route_id
ORDER BY active_trips DESC, route_id
