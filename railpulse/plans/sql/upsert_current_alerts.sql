-- On a complete tie the stored row wins, so an incoming winner differs from it.
SELECT * EXCLUDE (is_stored),
       CASE WHEN is_stored THEN 'unchanged' WHEN bool_or(is_stored) OVER alert THEN 'updated'
            ELSE 'inserted' END AS action
FROM (SELECT *, true AS is_stored FROM service_alerts
      UNION ALL
      SELECT *, false FROM accepted_alerts)
WHERE alert_id IS NOT NULL
WINDOW alert AS (PARTITION BY alert_id)
QUALIFY row_number() OVER (alert ORDER BY ingestion_ts DESC, cause DESC, effect DESC,
    header_text DESC, description_text DESC, affected_routes DESC, affected_stops DESC,
    active_period_start DESC, active_period_end DESC, is_stored DESC) = 1
