SELECT route_id, under_alert, count(*) AS records,
       count(*) FILTER (coalesce(arrival_delay, 0) <= 60) AS on_time,
       avg(arrival_delay) AS avg_delay_sec
FROM alerted_trips
GROUP BY ALL
