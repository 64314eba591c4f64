SELECT alert_id, cause, ingestion_ts
FROM service_alerts
WHERE alert_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY ingestion_ts, cause DESC) = 1
ORDER BY alert_id
