SELECT file_name, row_id, names, newest,
       if(list_contains(names, 'timestamp'), "timestamp", NULL) AS "timestamp",
       if(list_contains(names, 'ingestion_ts'), ingestion_ts, NULL) AS ingestion_ts,
       if(list_contains(names, 'alert_id'), alert_id, NULL) AS alert_id,
       if(list_contains(names, 'cause') AND NOT isnan(cause), cause, NULL) AS cause,
       if(list_contains(names, 'effect') AND NOT isnan(effect), effect, NULL) AS effect,
       if(list_contains(names, 'header_text'), header_text, NULL) AS header_text,
       if(list_contains(names, 'description_text'), description_text, NULL) AS description_text,
       if(list_contains(names, 'affected_routes'), affected_routes, NULL) AS affected_routes,
       if(list_contains(names, 'affected_stops'), affected_stops, NULL) AS affected_stops,
       if(list_contains(names, 'active_period_start'), active_period_start, NULL)
           AS active_period_start,
       if(list_contains(names, 'active_period_end'), active_period_end, NULL) AS active_period_end
FROM raw_service_alerts JOIN feed_files USING (file_name)
WHERE feed = 'service_alerts'
