WITH daily AS (
    SELECT route_id, ingestion_date, list_sort(list(arrival_delay))[(count(*) + 1) // 2]
        AS median_sec
    FROM trips WHERE route_id IS NOT NULL AND arrival_delay IS NOT NULL
    GROUP BY route_id, ingestion_date HAVING count(*) >= 10),
compared AS (
    SELECT d.*, count(e.median_sec) AS n, list(CAST(e.median_sec AS BIGINT)) AS baseline,
           if(n >= 5, list_sort(list(e.median_sec))[(n + 1) // 2], NULL) AS usual_sec
    FROM daily d
    LEFT JOIN daily e
           ON e.route_id = d.route_id AND d.ingestion_date - e.ingestion_date BETWEEN 1 AND 28
    GROUP BY d.route_id, d.ingestion_date, d.median_sec)
SELECT route_id, ingestion_date, median_sec, CAST(n AS INTEGER) AS baseline_days, usual_sec,
       list_sort(list_transform(baseline, lambda m: abs(m - usual_sec)))[(n + 1) // 2]
           AS spread_sec,
       CAST(median_sec AS BIGINT) - usual_sec > greatest(60, 3 * spread_sec) AS anomalous
FROM compared
