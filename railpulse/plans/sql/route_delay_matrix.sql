SELECT route_id, delay_category, c.severity, count(*) FILTER (t.severity = c.severity) AS "count",
       ((2000 * "count" + count(*)) // (2 * count(*))) / 10 AS pct
FROM recent_trips t JOIN categories c ON route_id IS NOT NULL
GROUP BY route_id, delay_category, c.severity
