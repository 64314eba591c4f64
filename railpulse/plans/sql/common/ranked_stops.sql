SELECT route_id, stop_id,
       CAST(row_number() OVER (PARTITION BY route_id ORDER BY avg_delay DESC, stop_id) AS INTEGER)
           AS stop_rank,
       records AS visits, avg_delay, max_delay, delayed_arrivals
FROM recent_figures
WHERE level = 'stop' AND route_id IS NOT NULL AND stop_id IS NOT NULL AND records >= 5
