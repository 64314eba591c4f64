WITH daily AS (
    SELECT route_id, ingestion_date, count(*) AS records,
           count(*) FILTER (coalesce(arrival_delay, 0) <= 60) AS on_time
    FROM trips WHERE route_id IS NOT NULL GROUP BY ALL)
SELECT route_id, ingestion_date, records, 100 * on_time / records AS on_time_pct,
       (SELECT 100 * sum(e.on_time) / sum(e.records) FROM daily e
        WHERE e.route_id = d.route_id AND d.ingestion_date - e.ingestion_date BETWEEN 0 AND 6)
           AS rolling_pct,
       (SELECT 100 * e.on_time / e.records FROM daily e
        WHERE e.route_id = d.route_id AND e.ingestion_date = d.ingestion_date - 7)
            AS week_before_pct
FROM daily d
