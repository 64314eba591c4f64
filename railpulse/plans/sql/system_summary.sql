SELECT count(DISTINCT trip_id) AS active_trips, count(DISTINCT route_id) AS routes_in_service,
       count(*) AS stops_tracked,
       (SELECT count(*) FROM alert_file_rows a WHERE a.newest) AS service_alerts,
       ((2000 * count(*) FILTER (abs(delay) <= 60) + count(delay))
              // nullif(2 * count(delay), 0)) / 10
           AS on_time_pct
FROM newest_trips
HAVING (SELECT count(DISTINCT feed) FROM feed_files) = 2
