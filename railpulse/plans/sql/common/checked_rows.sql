-- Halves go to even, so the lowest half still fits 32 bits and the highest does not.
SELECT *,
       CASE WHEN list_contains(names, 'ingestion_ts') THEN ingestion_ts
            WHEN list_contains(names, 'timestamp') THEN "timestamp"
            ELSE TIMESTAMPTZ '2026-04-15 17:00:00+00' END AS stored_ts,
       len(list_filter(numbers, lambda n: n < -2147483648.5 OR n >= 2147483647.5)) > 0 AS too_large,
       stored_ts IS NULL OR too_large AS is_refused
FROM (SELECT 'trip_updates' AS feed, *,
             [stop_sequence, arrival_delay, departure_delay, schedule_relationship] AS numbers
      FROM trip_file_rows
      UNION ALL BY NAME
      SELECT 'service_alerts' AS feed, *, [cause, effect] AS numbers FROM alert_file_rows)
