WITH sides AS (
    SELECT 'raw' AS side, ingestion_ts FROM accepted_trips
    UNION ALL
    SELECT 'stored', ingestion_ts FROM trip_updates
    UNION ALL
    SELECT 'only_raw', ingestion_ts
    FROM (SELECT * FROM accepted_trips EXCEPT ALL SELECT * FROM trip_updates)
    UNION ALL
    SELECT 'only_stored', ingestion_ts
    FROM (SELECT * FROM trip_updates EXCEPT ALL SELECT * FROM accepted_trips))
SELECT ingestion_ts, count(*) FILTER (side = 'raw') AS raw_rows,
       count(*) FILTER (side = 'stored') AS stored_rows,
       count(*) FILTER (side = 'only_raw') AS only_raw,
       count(*) FILTER (side = 'only_stored') AS only_stored,
       CASE WHEN stored_rows = 0 THEN 'missing' WHEN only_raw + only_stored = 0 THEN 'equal'
            ELSE 'differs' END AS status
FROM sides
GROUP BY ingestion_ts
HAVING raw_rows > 0
