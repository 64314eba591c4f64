SELECT route_id, date_trunc('hour', ingestion_ts) AS hour_start, count(*) AS known_delays,
       count(*) FILTER (arrival_delay > 60) / count(*) AS actual_share
FROM trip_updates
WHERE route_id IS NOT NULL AND arrival_delay IS NOT NULL
GROUP BY ALL
ORDER BY route_id, hour_start
