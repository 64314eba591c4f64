SELECT stop_id, count(*) AS records, count(*) FILTER (schedule_relationship = 1) AS skipped,
       count(*) FILTER (stood) AS dwells, avg(dwell) FILTER (stood) AS avg_dwell_sec,
       avg(CAST(departure_delay AS BIGINT) - arrival_delay) FILTER (stood) AS avg_added_delay_sec
FROM (SELECT *, (epoch_us(departure_time) - epoch_us(arrival_time)) / 1e6 AS dwell,
             schedule_relationship IS DISTINCT FROM 1 AND dwell BETWEEN 0 AND 3600 AS stood
      FROM trip_updates WHERE stop_id IS NOT NULL)
GROUP BY stop_id
