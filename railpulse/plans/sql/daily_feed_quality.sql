SELECT ingestion_date, count(*) AS records, count(arrival_delay) AS with_delay,
       count(arrival_time) AS with_arrival_time,
       count(*) FILTER (trip_id IS NULL OR route_id IS NULL OR stop_id IS NULL) AS missing_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trips) d
                   WHERE d.ingestion_date = t.ingestion_date) AS repeated_rows,
       (SELECT count(*)
        FROM (SELECT ingestion_date FROM (SELECT DISTINCT * FROM trips)
              WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence IS NOT NULL
              GROUP BY ingestion_date, ingestion_ts, trip_id, stop_id, stop_sequence
              HAVING count(*) > 1) k
        WHERE k.ingestion_date = t.ingestion_date) AS conflicting_keys,
       count(*) FILTER (departure_time < arrival_time) AS reversed_times,
       count(*) FILTER (arrival_time < ingestion_ts - INTERVAL 1 HOUR) AS stale_rows
FROM trips t
GROUP BY ingestion_date
