WITH RECURSIVE late AS (
    SELECT DISTINCT {'day': ingestion_date, 'trip': trip_id} AS run, stop_id, arrival_time
    FROM trips
    WHERE arrival_delay > 300 AND trip_id IS NOT NULL AND stop_id IS NOT NULL
      AND arrival_time IS NOT NULL),
links AS (
    SELECT DISTINCT a.run AS here, b.run AS there FROM late a JOIN late b USING (stop_id)
    WHERE abs(epoch_us(a.arrival_time) - epoch_us(b.arrival_time)) <= 600000000),
reach (run, other) AS (
    SELECT run, run FROM late UNION SELECT run, there FROM reach JOIN links ON here = other)
SELECT run.day AS ingestion_date, run.trip AS trip_id, min(other).day AS cluster_date,
       min(other).trip AS cluster_trip, count(*) AS cluster_runs
FROM reach
GROUP BY run
