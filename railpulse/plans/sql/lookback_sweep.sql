SELECT CAST(d AS INTEGER) AS days, count(ingestion_ts) AS total_records,
       count(DISTINCT t.trip_id) AS unique_trips, count(DISTINCT t.route_id) AS active_routes,
       count(DISTINCT t.stop_id) AS stops_tracked,
       coalesce(sign(sum(arrival_delay))
                * ((200 * abs(sum(arrival_delay)) + 60 * count(arrival_delay))
                   // (120 * count(arrival_delay))) / 100, 0) AS avg_delay_minutes,
       CAST(coalesce(max(arrival_delay) // 60, 0) AS DOUBLE) AS max_delay_minutes,
       min(ingestion_ts) AS earliest_data, max(ingestion_ts) AS latest_data
FROM range(1, 31) AS lookbacks (d)
LEFT JOIN trip_updates t ON ingestion_ts >= TIMESTAMPTZ '2026-04-15 08:00:00+00' - to_hours(24 * d)
GROUP BY d
