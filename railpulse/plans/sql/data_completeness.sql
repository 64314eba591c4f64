SELECT count(delay) AS with_delay, count(arrival_time) AS with_arrival_time
FROM newest_trips
HAVING 'trip_updates' IN (SELECT feed FROM feed_files)
