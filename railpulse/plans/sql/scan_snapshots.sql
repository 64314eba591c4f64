SELECT file_name, t.* EXCLUDE (file_name, row_id, names, newest) REPLACE (
    if(list_contains(names, 'stop_sequence'), r.stop_sequence::DOUBLE, NULL) AS stop_sequence,
    if(list_contains(names, 'arrival_delay'), r.arrival_delay, NULL) AS arrival_delay,
    if(list_contains(names, 'departure_delay'), r.departure_delay, NULL) AS departure_delay,
    if(list_contains(names, 'schedule_relationship'), r.schedule_relationship::DOUBLE, NULL)
        AS schedule_relationship)
FROM trip_file_rows t JOIN raw_trip_updates r USING (file_name, row_id)
