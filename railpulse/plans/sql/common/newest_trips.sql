SELECT *, if(isfinite(arrival_delay), arrival_delay, NULL) AS delay,
       CAST(trunc(delay) AS HUGEINT) * 1000000000 + CAST((delay - trunc(delay)) * 1e9 AS HUGEINT)
           AS nanos
FROM trip_file_rows
WHERE newest
