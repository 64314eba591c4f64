SELECT ingestion_date, trip_id, stop_id, count(*) OVER calls AS reports,
       min(ingestion_ts) OVER calls AS first_seen, ingestion_ts AS last_seen,
       arrival_delay, arrival_time, route_id
FROM trips
WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL
WINDOW calls AS (PARTITION BY ingestion_date, trip_id, stop_id)
QUALIFY row_number() OVER (calls ORDER BY ingestion_ts DESC, arrival_delay DESC,
                                          arrival_time DESC, route_id DESC) = 1
