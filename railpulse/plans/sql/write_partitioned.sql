SELECT table_name, CAST(timezone('UTC', ingestion_ts) AS DATE) AS ingestion_date,
       count(*) AS records, count(DISTINCT id) AS distinct_ids,
       min(ingestion_ts) AS earliest, max(ingestion_ts) AS latest
FROM (SELECT 'trip_updates' AS table_name, ingestion_ts, trip_id AS id FROM trip_updates
      UNION ALL
      SELECT 'service_alerts', ingestion_ts, alert_id FROM service_alerts)
GROUP BY ALL
