SELECT CAST(isodow(timezone('Europe/Berlin', arrival_time)) AS INTEGER) AS weekday,
       CAST(hour(timezone('Europe/Berlin', arrival_time)) AS INTEGER) AS local_hour,
       count(*) AS records, count(*) FILTER (arrival_delay > 60) AS delayed_arrivals,
       avg(arrival_delay) AS avg_delay_sec
FROM trip_updates
WHERE arrival_time IS NOT NULL
GROUP BY ALL
