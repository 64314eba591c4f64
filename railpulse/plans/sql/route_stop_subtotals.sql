SELECT CASE WHEN grouping(route_id) = 0 AND grouping(stop_id) = 0 THEN 'route_stop'
            WHEN grouping(route_id) = 0 THEN 'route' WHEN grouping(stop_id) = 0 THEN 'stop'
            ELSE 'system' END AS level,
       route_id, stop_id, count(*) AS records, count(DISTINCT trip_id) AS unique_trips,
       count(*) FILTER (coalesce(arrival_delay, 0) <= 60) AS on_time,
       avg(arrival_delay) AS avg_delay_sec
FROM trip_updates
GROUP BY CUBE (route_id, stop_id)
