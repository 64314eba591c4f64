SELECT t.*, alerts_ts, service_alerts
FROM (SELECT ingestion_ts, count(DISTINCT trip_id) AS active_trips,
             count(DISTINCT route_id) AS routes_in_service, count(*) AS stops_tracked,
             ((2000 * count(*) FILTER (arrival_delay BETWEEN -60 AND 60) + count(arrival_delay))
              // nullif(2 * count(arrival_delay), 0)) / 10 AS on_time_pct
      FROM trip_updates GROUP BY ingestion_ts) t
ASOF LEFT JOIN (SELECT ingestion_ts AS alerts_ts, count(*) AS service_alerts
                FROM service_alerts GROUP BY ALL) a ON ingestion_ts >= alerts_ts
