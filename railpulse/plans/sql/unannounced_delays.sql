SELECT route_id, ingestion_date, count(*) AS records, count(DISTINCT trip_id) AS trips,
       max(arrival_delay) AS max_delay_sec, min(ingestion_ts) AS first_seen
FROM alerted_trips
WHERE arrival_delay > 300 AND NOT under_alert
GROUP BY ALL
