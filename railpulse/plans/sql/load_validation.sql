SELECT count(*) AS records, min(ingestion_ts) AS earliest, max(ingestion_ts) AS latest
FROM trip_updates
