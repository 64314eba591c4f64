SELECT coalesce(CAST(ingestion_date AS VARCHAR), 'all') AS period, count(*) AS records,
       count(DISTINCT trip_id) AS unique_trips, count(DISTINCT route_id) AS active_routes,
       count(DISTINCT stop_id) AS stops_tracked
FROM trips
GROUP BY ROLLUP (ingestion_date)
ORDER BY period
