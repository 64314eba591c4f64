SELECT route_id, n AS known_delays,
       delays[(50 * n + 99) // 100] AS p50_sec, delays[(90 * n + 99) // 100] AS p90_sec,
       delays[(95 * n + 99) // 100] AS p95_sec, delays[(99 * n + 99) // 100] AS p99_sec
FROM (SELECT route_id, count(*) AS n, list_sort(list(arrival_delay)) AS delays
      FROM trip_updates WHERE route_id IS NOT NULL AND arrival_delay IS NOT NULL GROUP BY ALL)
