WITH polls AS (
    SELECT route_id, ingestion_ts, avg(arrival_delay) > 300 AS bad, max(arrival_delay) AS worst
    FROM trip_updates WHERE route_id IS NOT NULL AND arrival_delay IS NOT NULL GROUP BY ALL),
marked AS (
    SELECT *, lag(bad) OVER w AND ingestion_ts <= lag(ingestion_ts) OVER w + INTERVAL 30 MINUTE
                  AS goes_on
    FROM polls WINDOW w AS (PARTITION BY route_id ORDER BY ingestion_ts))
SELECT route_id, min(ingestion_ts) AS started, max(ingestion_ts) AS ended, count(*) AS snapshots,
       max(worst) AS max_delay_sec
FROM (SELECT *, count(*) FILTER (goes_on IS NOT TRUE)
                    OVER (PARTITION BY route_id ORDER BY ingestion_ts) AS episode
      FROM marked WHERE bad)
GROUP BY route_id, episode
