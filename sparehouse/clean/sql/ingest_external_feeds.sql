SELECT file_path, feed, dataset, retrieved_at, status, coalesce(size, 0) AS records FROM feed_files
