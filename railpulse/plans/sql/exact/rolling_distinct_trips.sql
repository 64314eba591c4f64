SELECT route_id, d.day, records,
       count(DISTINCT trip_id) FILTER (d.day - ingestion_date < 7) AS trips_7d,
       count(DISTINCT trip_id) AS trips_30d
FROM (SELECT route_id, ingestion_date AS day, count(*) AS records FROM trips GROUP BY ALL) d
JOIN trips USING (route_id)
WHERE d.day - ingestion_date BETWEEN 0 AND 29
GROUP BY ALL
ORDER BY route_id, d.day
