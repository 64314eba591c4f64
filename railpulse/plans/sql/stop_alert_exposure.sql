WITH due AS (
    SELECT stop_id AS id, count(*) AS n, count(DISTINCT trip_id) AS trip_count FROM trip_updates
    WHERE EXISTS (SELECT 1 FROM alert_items a WHERE kind = 'stop' AND a.id = stop_id
                                                AND since <= arrival_time AND arrival_time < until)
    GROUP BY stop_id),
covered AS (
    SELECT id, CAST(sum(epoch_us(period_end) - epoch_us(period_start)) // 1000000 AS BIGINT) AS sec
    FROM alert_periods WHERE kind = 'stop' GROUP BY id)
SELECT id AS stop_id, alerts, coalesce(sec, 0) AS covered_sec, coalesce(n, 0) AS affected_rows,
       coalesce(trip_count, 0) AS affected_trips
FROM (SELECT id, count(DISTINCT alert_id) AS alerts
      FROM alert_items WHERE kind = 'stop' GROUP BY id)
LEFT JOIN covered USING (id) LEFT JOIN due USING (id)
