-- Integer arithmetic rounds the exact quotients, halves away from zero.
SELECT CASE WHEN grouping(stop_id) = 0 THEN 'stop' WHEN grouping(route_id) = 0 THEN 'route'
            WHEN grouping(hour) = 0 THEN 'hour' WHEN grouping(severity) = 0 THEN 'severity'
            ELSE 'all' END AS level,
       route_id, stop_id, hour, severity,
       count(*) AS records,
       count(*) FILTER (coalesce(arrival_delay, 0) <= 60) AS on_time,
       count(*) FILTER (arrival_delay > 60) AS delayed_arrivals,
       ((2000 * on_time + records) // nullif(2 * records, 0)) / 10 AS on_time_pct,
       coalesce(sign(sum(arrival_delay))
                * ((200 * abs(sum(arrival_delay)) + 60 * count(arrival_delay))
                   // (120 * count(arrival_delay))) / 100, 0) AS avg_delay,
       CAST(coalesce(max(arrival_delay) // 60, 0) AS DOUBLE) AS max_delay
FROM recent_trips
GROUP BY GROUPING SETS ((), (route_id), (route_id, stop_id), (hour), (severity))
