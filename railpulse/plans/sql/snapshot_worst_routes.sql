SELECT route_id,
       sign(total) * (whole + if(2 * rest > unit OR (2 * rest = unit AND whole % 2 = 1), 1, 0))
           / 100 AS avg_delay_sec,
       num_stops, avg_delay_sec / 60 AS avg_delay_min
FROM (SELECT route_id, count(*) AS num_stops, sum(nanos) AS total, num_stops * 10000000 AS unit,
             abs(total) // unit AS whole, abs(total) % unit AS rest
      FROM newest_trips WHERE route_id IS NOT NULL AND delay IS NOT NULL GROUP BY route_id)
ORDER BY avg_delay_sec DESC, route_id LIMIT 5
