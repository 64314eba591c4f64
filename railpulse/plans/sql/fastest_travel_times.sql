WITH RECURSIVE rides AS (
    SELECT stop_id AS here, lead(stop_id) OVER run AS there,
           (epoch_us(lead(arrival_time) OVER run) - epoch_us(arrival_time)) // 1000000 AS sec
    FROM (SELECT * FROM trips
          WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND arrival_time IS NOT NULL
            AND stop_sequence > 0
          QUALIFY row_number() OVER (
              PARTITION BY ingestion_date, trip_id, stop_sequence
              ORDER BY ingestion_ts DESC, arrival_time DESC, stop_id DESC) = 1)
    WINDOW run AS (PARTITION BY ingestion_date, trip_id ORDER BY stop_sequence)),
links AS (
    SELECT here, there, list_sort(list(sec))[(count(*) + 1) // 2] AS sec
    FROM rides WHERE sec >= 1 GROUP BY here, there),
best (stop_id, travel_sec, hops) USING KEY (stop_id) AS (
    SELECT 'S0010', CAST(0 AS BIGINT), 0
    UNION ALL
    (SELECT there, b.travel_sec + sec, b.hops + 1
     FROM best b JOIN links ON here = b.stop_id LEFT JOIN recurring.best old ON old.stop_id = there
     WHERE old.stop_id IS NULL OR (b.travel_sec + sec, b.hops + 1) < (old.travel_sec, old.hops)
     QUALIFY row_number() OVER (PARTITION BY there ORDER BY b.travel_sec + sec, b.hops) = 1))
SELECT * FROM best
