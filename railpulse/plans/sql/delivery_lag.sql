SELECT feed, file_name, modified_at, min(own_time) AS earliest, max(own_time) AS latest,
       CAST(floor((epoch_us(modified_at) - epoch_us(latest)) / 1e6) AS BIGINT) AS lag_sec
FROM feed_files
LEFT JOIN (SELECT file_name,
                  if(list_contains(names, 'ingestion_ts'), ingestion_ts, "timestamp") AS own_time
           FROM checked_rows) USING (file_name)
GROUP BY feed, file_name, modified_at
