WITH kept AS (
    SELECT *, epoch_us(arrival_time) AS micros FROM trips
    WHERE trip_id IS NOT NULL AND route_id IS NOT NULL AND stop_id IS NOT NULL
      AND arrival_time IS NOT NULL AND stop_sequence > 0
    QUALIFY row_number() OVER (
        PARTITION BY route_id, stop_id, stop_sequence, ingestion_date, trip_id
        ORDER BY ingestion_ts DESC, arrival_time DESC) = 1)
SELECT route_id, stop_id, stop_sequence, count(*) AS headways,
       list_sort(list(gap))[(count(*) + 1) // 2] AS median_sec, max(gap) AS max_sec,
       count(*) FILTER (gap < 120) AS bunched
FROM (SELECT *, (micros - lag(micros) OVER (PARTITION BY route_id, stop_id, stop_sequence,
                                            ingestion_date ORDER BY micros)) // 1000000 AS gap
      FROM kept)
WHERE gap IS NOT NULL
GROUP BY route_id, stop_id, stop_sequence
