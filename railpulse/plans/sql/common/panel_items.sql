SELECT 'overview' AS panel, 'all' AS item, records, avg_delay
FROM recent_figures WHERE level = 'all'
UNION ALL
SELECT 'routes', route_id, records, avg_delay FROM recent_figures
WHERE level = 'route' AND route_id IS NOT NULL AND records >= 10
UNION ALL
SELECT 'hours', CAST(hour AS VARCHAR), records, avg_delay FROM recent_figures WHERE hour IS NOT NULL
UNION ALL
SELECT 'categories', delay_category, records, avg_delay
FROM recent_figures JOIN categories USING (severity)
UNION ALL
SELECT 'stops', stop_id, visits, avg_delay
FROM ranked_stops WHERE route_id = '01' AND stop_rank <= 15
UNION ALL
SELECT DISTINCT 'route_list', route_id, NULL, NULL FROM trip_updates
WHERE route_id IS NOT NULL AND EXISTS (SELECT 1 FROM recent_trips)
