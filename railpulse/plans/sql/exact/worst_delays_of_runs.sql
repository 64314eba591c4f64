SELECT ingestion_date, trip_id, list(worst ORDER BY ingestion_ts) AS worst_per_snapshot
FROM (SELECT ingestion_date, trip_id, ingestion_ts, max(arrival_delay) AS worst
      FROM trips WHERE trip_id IS NOT NULL AND arrival_delay IS NOT NULL GROUP BY ALL)
GROUP BY ALL
HAVING count(*) > 1
ORDER BY ingestion_date, trip_id
