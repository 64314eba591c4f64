WITH stored_columns AS (
    SELECT 'trip_updates' AS feed, column_name FROM (DESCRIBE SELECT * FROM trip_updates)
    UNION ALL
    SELECT 'service_alerts', column_name FROM (DESCRIBE SELECT * FROM service_alerts)),
variants AS (
    SELECT file_name, c.name AS column_name, coalesce(c.dtype, 'unknown') AS dtype
    FROM feed_files, unnest(file_columns) AS t (c) WHERE c.name IS NOT NULL
    UNION
    SELECT file_name, column_name, 'absent' FROM feed_files JOIN stored_columns USING (feed)
    WHERE NOT list_contains(names, column_name))
SELECT f.feed, v.column_name, dtype, s.feed IS NOT NULL AS is_stored, count(*) AS files,
       CAST(sum(f.records) AS BIGINT) AS records, max(modified_at) AS last_modified
FROM variants v JOIN feed_files f USING (file_name)
LEFT JOIN stored_columns s ON s.feed = f.feed AND s.column_name = v.column_name
GROUP BY ALL
