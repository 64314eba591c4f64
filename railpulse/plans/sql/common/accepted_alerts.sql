SELECT stored_ts AS ingestion_ts, alert_id,
       CAST(round_even(cause, 0) AS INTEGER) AS cause,
       CAST(round_even(effect, 0) AS INTEGER) AS effect,
       header_text, description_text, affected_routes, affected_stops,
       active_period_start, active_period_end
FROM checked_rows
WHERE feed = 'service_alerts' AND NOT is_refused
