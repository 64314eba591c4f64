WITH calls AS (
    SELECT * FROM trips WHERE trip_id IS NOT NULL AND route_id IS NOT NULL AND stop_id IS NOT NULL
), arrivals AS (
    SELECT *, epoch_us(arrival_time) - arrival_delay::BIGINT * 1000000 AS planned FROM calls
    WHERE planned IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ingestion_date, trip_id, route_id, stop_id
                               ORDER BY ingestion_ts DESC, arrival_time DESC, arrival_delay DESC) = 1
), departures AS (
    SELECT *, epoch_us(departure_time) - departure_delay::BIGINT * 1000000 AS planned FROM calls
    WHERE planned IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ingestion_date, trip_id, route_id, stop_id
                               ORDER BY ingestion_ts DESC, departure_time DESC,
                                        departure_delay DESC) = 1
), changes AS (
    SELECT a.stop_id, a.route_id AS from_route, d.route_id AS to_route,
           epoch_us(d.departure_time) < epoch_us(a.arrival_time) + 120000000 AS is_missed
    FROM arrivals a JOIN departures d
      ON a.stop_id = d.stop_id AND a.route_id <> d.route_id
     AND d.planned - a.planned BETWEEN 120000000 AND 1800000000
    QUALIFY row_number() OVER (PARTITION BY a.ingestion_date, a.trip_id, a.route_id, a.stop_id
                               ORDER BY d.planned, d.route_id, d.departure_time) = 1
)
SELECT stop_id, from_route, to_route, count(*) AS connections, count(*) FILTER (is_missed) AS missed
FROM changes GROUP BY ALL
