SELECT count(*) AS total_updates, count(DISTINCT trip_id) AS unique_trips,
       count(DISTINCT route_id) AS unique_routes,
       first(if(list_contains(names, 'timestamp'), "timestamp", ingestion_ts) ORDER BY row_id)
           AS data_timestamp
FROM newest_trips
HAVING 'trip_updates' IN (SELECT feed FROM feed_files)
