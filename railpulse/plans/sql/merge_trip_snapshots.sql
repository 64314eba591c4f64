SELECT ingestion_ts,
       if(ingestion_ts IN (SELECT ingestion_ts FROM trip_updates), 'replaced', 'inserted')
           AS action,
       count(*) AS records, CAST(sum(arrival_delay) AS BIGINT) AS delay_sum
FROM accepted_trips GROUP BY ingestion_ts
UNION ALL
SELECT ingestion_ts, 'kept', count(*), CAST(sum(arrival_delay) AS BIGINT)
FROM trip_updates ANTI JOIN accepted_trips USING (ingestion_ts) GROUP BY ingestion_ts
