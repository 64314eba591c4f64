SELECT stop_id, list_sort(list(arrival_delay)) AS delays
FROM trip_updates
WHERE stop_id IS NOT NULL AND arrival_delay IS NOT NULL
GROUP BY stop_id
ORDER BY stop_id
