SELECT stop_id AS from_stop, lead(stop_id) OVER run AS to_stop,
       CAST(arrival_delay AS BIGINT) AS x, CAST(lead(arrival_delay) OVER run AS BIGINT) AS y
FROM (SELECT * FROM trips
      WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND arrival_delay IS NOT NULL
        AND stop_sequence > 0
      QUALIFY row_number() OVER (PARTITION BY ingestion_date, trip_id, stop_sequence
                                 ORDER BY ingestion_ts DESC, arrival_delay DESC, stop_id DESC) = 1)
WINDOW run AS (PARTITION BY ingestion_date, trip_id ORDER BY stop_sequence)
QUALIFY to_stop IS NOT NULL
