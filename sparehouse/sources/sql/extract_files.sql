SELECT *, csv_records(content) AS records,
       row_number() OVER (PARTITION BY dataset ORDER BY retrieved_at, file_path) AS turn,
       coalesce(len(csv_records(content)) > 0 AND len(regexp_extract_all(content, '"')) % 2 = 0, false) AS is_sound
FROM landed_files WHERE feed = 'extract'
