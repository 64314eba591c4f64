SELECT stop_id, count(*) FILTER (arrival_delay < -60) / count(*) AS early_share,
       count(*) FILTER (arrival_delay BETWEEN -60 AND 60) / count(*) AS on_time_share,
       count(*) FILTER (arrival_delay BETWEEN 61 AND 300) / count(*) AS minor_share,
       count(*) FILTER (arrival_delay > 300) / count(*) AS major_share
FROM trip_updates
WHERE stop_id IS NOT NULL AND arrival_delay IS NOT NULL
GROUP BY stop_id
HAVING count(*) >= 5
ORDER BY stop_id
