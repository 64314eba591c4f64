SELECT regexp_extract(file_name, '^feed_(trip_updates|service_alerts)_', 1) AS feed,
       file_name, modified_at, file_columns,
       coalesce(list_transform(file_columns, lambda c: c.name), []) AS names,
       CASE feed WHEN 'trip_updates'
            THEN (SELECT count(*) FROM raw_trip_updates r WHERE r.file_name = f.file_name)
            ELSE (SELECT count(*) FROM raw_service_alerts r WHERE r.file_name = f.file_name)
       END AS records,
       row_number() OVER (PARTITION BY feed ORDER BY modified_at DESC, file_name DESC) = 1 AS newest
FROM snapshot_files f
WHERE regexp_full_match(file_name, 'feed_(trip_updates|service_alerts)_[^/]*\.parquet')
