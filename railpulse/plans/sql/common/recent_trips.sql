SELECT *,
       CAST(hour(timezone('UTC', arrival_time)) AS INTEGER) AS hour,
       CASE WHEN coalesce(arrival_delay, 0) <= 0 THEN 1 WHEN arrival_delay <= 60 THEN 2
            WHEN arrival_delay <= 180 THEN 3 WHEN arrival_delay <= 300 THEN 4
            WHEN arrival_delay <= 600 THEN 5 ELSE 6 END AS severity
FROM trip_updates
WHERE ingestion_ts >= TIMESTAMPTZ '2026-04-08 08:00:00+00'
