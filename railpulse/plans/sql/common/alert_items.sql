SELECT * FROM (
    SELECT kind, alert_id, ingestion_ts,
           regexp_replace(item, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS id,
           coalesce(active_period_start, ingestion_ts) AS since,
           coalesce(active_period_end, ingestion_ts) AS until
    FROM (SELECT 'route' AS kind, *, unnest(string_split(affected_routes, ',')) AS item
          FROM service_alerts
          UNION ALL
          SELECT 'stop', *, unnest(string_split(affected_stops, ',')) FROM service_alerts))
WHERE id <> ''
