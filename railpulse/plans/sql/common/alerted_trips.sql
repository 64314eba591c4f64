SELECT *, EXISTS (SELECT 1 FROM alert_items a
                  WHERE kind = 'route' AND id = t.route_id
                    AND since <= t.ingestion_ts AND t.ingestion_ts < until) AS under_alert
FROM trips t
WHERE route_id IS NOT NULL
