SELECT feed, file_name, coalesce(trip_id, alert_id) AS id,
       concat_ws(',', if(stored_ts IS NULL, 'null_time', NULL),
                 if(c.too_large, 'out_of_range', NULL)) AS reason,
       coalesce(array_to_string(list_filter(
           if(feed = 'service_alerts', ['cause', 'effect'],
              ['stop_sequence', 'arrival_delay', 'departure_delay', 'schedule_relationship']),
           lambda name, i: numbers[i] < -2147483648.5 OR numbers[i] >= 2147483647.5), ','), '')
           AS too_large
FROM checked_rows c
WHERE is_refused
