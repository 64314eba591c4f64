SELECT file_name, row_id, names, newest,
       if(list_contains(names, 'timestamp'), "timestamp", NULL) AS "timestamp",
       if(list_contains(names, 'ingestion_ts'), ingestion_ts, NULL) AS ingestion_ts,
       if(list_contains(names, 'trip_id'), trip_id, NULL) AS trip_id,
       if(list_contains(names, 'route_id'), route_id, NULL) AS route_id,
       if(list_contains(names, 'stop_id'), stop_id, NULL) AS stop_id,
       if(list_contains(names, 'stop_sequence'), stop_sequence, 0) AS stop_sequence,
       if(list_contains(names, 'arrival_delay') AND NOT isnan(arrival_delay), arrival_delay, NULL)
           AS arrival_delay,
       if(list_contains(names, 'arrival_time'), arrival_time, NULL) AS arrival_time,
       if(list_contains(names, 'departure_delay') AND NOT isnan(departure_delay),
          departure_delay, NULL) AS departure_delay,
       if(list_contains(names, 'departure_time'), departure_time, NULL) AS departure_time,
       if(list_contains(names, 'schedule_relationship'), schedule_relationship, 0)
           AS schedule_relationship
FROM raw_trip_updates JOIN feed_files USING (file_name)
WHERE feed = 'trip_updates'
