WITH calls AS (
    SELECT * FROM trips WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence > 0
    QUALIFY row_number() OVER (PARTITION BY ingestion_date, trip_id, stop_sequence
                               ORDER BY ingestion_ts DESC, arrival_time DESC NULLS LAST,
                                        departure_time DESC NULLS LAST, stop_id DESC) = 1
), pairs AS (
    SELECT a.stop_id AS from_stop, b.stop_id AS to_stop,
           list_sort(list((epoch_us(b.arrival_time) - epoch_us(a.departure_time)) // 1000000)) AS s
    FROM calls a JOIN calls b USING (ingestion_date, trip_id)
    WHERE a.stop_sequence < b.stop_sequence
      AND epoch_us(b.arrival_time) - epoch_us(a.departure_time) >= 1000000
    GROUP BY ALL
)
SELECT from_stop, to_stop, len(s) AS rides, s[(50 * rides + 99) // 100] AS p50_sec,
       s[(95 * rides + 99) // 100] AS p95_sec, p95_sec - p50_sec AS buffer_sec
FROM pairs
