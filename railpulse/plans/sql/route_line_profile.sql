WITH calls AS (
    SELECT * FROM trips
    WHERE trip_id IS NOT NULL AND route_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence > 0
    QUALIFY row_number() OVER (PARTITION BY ingestion_date, trip_id, route_id, stop_sequence
                               ORDER BY ingestion_ts DESC, arrival_delay DESC NULLS LAST,
                                        stop_id DESC) = 1
), placed AS (
    SELECT *, CAST(row_number() OVER run AS INTEGER) AS position,
           list(stop_id) OVER (run ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS stops
    FROM calls
    WINDOW run AS (PARTITION BY ingestion_date, trip_id, route_id ORDER BY stop_sequence)
)
SELECT route_id,
       CAST(dense_rank() OVER (PARTITION BY route_id ORDER BY count(*) DESC, stops) AS INTEGER)
           AS pattern_rank,
       position, stop_id, count(*) AS runs, avg(arrival_delay) AS avg_delay_sec,
       count(*) FILTER (arrival_delay > 60) AS delayed_arrivals
FROM placed GROUP BY route_id, stops, position, stop_id
