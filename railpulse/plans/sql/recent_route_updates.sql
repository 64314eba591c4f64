SELECT * FROM trip_updates
WHERE route_id = '01' AND ingestion_ts > TIMESTAMPTZ '2026-04-08 08:00:00+00'
