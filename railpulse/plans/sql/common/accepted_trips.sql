SELECT stored_ts AS ingestion_ts, trip_id, route_id, stop_id,
       CAST(stop_sequence AS INTEGER) AS stop_sequence,
       CAST(round_even(arrival_delay, 0) AS INTEGER) AS arrival_delay, arrival_time,
       CAST(round_even(departure_delay, 0) AS INTEGER) AS departure_delay, departure_time,
       CAST(schedule_relationship AS INTEGER) AS schedule_relationship
FROM checked_rows
WHERE feed = 'trip_updates' AND NOT is_refused
