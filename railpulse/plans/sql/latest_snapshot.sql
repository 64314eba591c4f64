SELECT feed, file_name, modified_at, records FROM feed_files WHERE newest
