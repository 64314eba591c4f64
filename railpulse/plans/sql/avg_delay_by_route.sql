SELECT route_id,
       sign(sum(arrival_delay))
       * ((200 * abs(sum(arrival_delay)) + 60 * count(arrival_delay))
          // (120 * count(arrival_delay))) / 100 AS avg_delay_min
FROM trip_updates
GROUP BY route_id
ORDER BY avg_delay_min DESC NULLS FIRST, route_id NULLS LAST
