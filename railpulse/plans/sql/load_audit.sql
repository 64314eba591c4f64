SELECT feed, file_name, records, count(*) OVER (PARTITION BY feed) AS files_found,
       CAST(sum(records) OVER (PARTITION BY feed) AS BIGINT) AS total_records
FROM feed_files
