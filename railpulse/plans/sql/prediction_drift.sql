SELECT CAST(least(60, greatest(0, 5 * floor(minutes_ahead / 5))) AS INTEGER) AS horizon_min,
       count(*) AS predictions, avg(miss) AS mean_error_sec, avg(abs(miss)) AS mean_abs_error_sec,
       count(*) FILTER (abs(miss) <= 60) AS within_minute
FROM (SELECT *,
             CAST(arrival_delay AS BIGINT) - first_value(arrival_delay) OVER newest_first AS miss,
             (epoch_us(arrival_time) - epoch_us(ingestion_ts)) / 6e7 AS minutes_ahead
      FROM trips
      WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND arrival_delay IS NOT NULL
        AND arrival_time IS NOT NULL
      WINDOW newest_first AS (PARTITION BY ingestion_date, trip_id, stop_id
                              ORDER BY ingestion_ts DESC, arrival_delay DESC)
      QUALIFY ingestion_ts < first_value(ingestion_ts) OVER newest_first)
GROUP BY ALL
