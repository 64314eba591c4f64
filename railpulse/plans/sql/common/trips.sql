SELECT *, CAST(timezone('UTC', ingestion_ts) AS DATE) AS ingestion_date FROM trip_updates
