SELECT ingestion_date, route_id, count(*) AS records,
       count(*) FILTER (coalesce(arrival_delay, 0) <= 60) AS on_time,
       count(arrival_delay) AS known_delays, CAST(sum(arrival_delay) AS BIGINT) AS delay_sum,
       max(arrival_delay) AS max_delay_sec
FROM trips
WHERE route_id IS NOT NULL
GROUP BY ALL
