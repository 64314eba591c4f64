SELECT CAST(hour(timezone('UTC', ingestion_ts)) AS INTEGER) AS hour, count(*) AS trips
FROM trip_updates
GROUP BY ALL
ORDER BY hour
