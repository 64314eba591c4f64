SELECT * EXCLUDE (lenient, strict, known),
       CAST(rank() OVER (ORDER BY lenient_pct DESC) AS INTEGER) AS lenient_rank,
       CAST(if(known > 0, rank() OVER (ORDER BY strict_pct DESC NULLS LAST), NULL) AS INTEGER)
           AS strict_rank
FROM (SELECT route_id, count(*) AS records, count(arrival_delay) AS known,
             records - known AS unknown_delays, count(*) FILTER (arrival_delay < -60) AS early,
             count(*) FILTER (coalesce(arrival_delay, 0) <= 60) AS lenient,
             count(*) FILTER (arrival_delay BETWEEN -60 AND 60) AS strict,
             ((2000 * lenient + records) // (2 * records)) / 10 AS lenient_pct,
             ((2000 * strict + known) // nullif(2 * known, 0)) / 10 AS strict_pct
      FROM trip_updates WHERE route_id IS NOT NULL GROUP BY route_id HAVING count(*) >= 10)
