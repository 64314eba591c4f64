SELECT feed, file_name, count(row_id) FILTER (stored_ts IS NULL) AS null_times,
       count(*) FILTER (too_large) AS out_of_range, count(*) FILTER (is_refused) AS refused,
       refused = 0 AS loadable
FROM feed_files LEFT JOIN checked_rows USING (feed, file_name)
GROUP BY feed, file_name
