WITH kept AS (
    SELECT *, to_json({'c': cause, 'e': effect, 'h': header_text, 'd': description_text,
                       'r': affected_routes, 's': affected_stops, 'f': active_period_start,
                       't': active_period_end})::VARCHAR AS content
    FROM service_alerts WHERE alert_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY alert_id, ingestion_ts ORDER BY cause DESC, effect DESC,
        header_text DESC, description_text DESC, affected_routes DESC, affected_stops DESC,
        active_period_start DESC, active_period_end DESC) = 1),
numbered AS (
    SELECT *, CAST(count(*) FILTER (content IS DISTINCT FROM former)
                   OVER (PARTITION BY alert_id ORDER BY ingestion_ts) AS INTEGER) AS version
    FROM (SELECT *, lag(content) OVER (PARTITION BY alert_id ORDER BY ingestion_ts) AS former
          FROM kept))
SELECT alert_id, version, valid_from,
       lead(valid_from) OVER (PARTITION BY alert_id ORDER BY version) AS valid_to,
       * EXCLUDE (alert_id, version, valid_from)
FROM (SELECT min(ingestion_ts) AS valid_from, max(ingestion_ts) AS last_seen, count(*) AS snapshots,
             * EXCLUDE (ingestion_ts, content, former)
      FROM numbered GROUP BY ALL)
