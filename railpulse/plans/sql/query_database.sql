SELECT stop_id, count(*) AS visits, count(arrival_delay) AS known_delays,
       CAST(sum(arrival_delay) AS BIGINT) AS delay_sum, max(arrival_delay) AS max_delay_sec,
       max(ingestion_ts) AS latest
FROM recent_trips
WHERE route_id = '01' AND stop_id IS NOT NULL
GROUP BY stop_id
