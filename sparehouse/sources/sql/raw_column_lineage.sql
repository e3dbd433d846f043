WITH spellings AS (
    SELECT dataset, name AS column_name, coalesce(csv_fields(header)[place], '') AS source_header, count(*) AS loads,
           sum(size)::BIGINT AS rows_loaded, min_by(file_path, turn) AS first_file,
           max_by(file_path, turn) AS last_file, list(turn) AS turns
    FROM extract_columns
    JOIN (SELECT file_path, records[1] AS header, len(records) - 1 AS size FROM extract_files) USING (file_path)
    GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (turns) FROM spellings AS s, LATERAL (
    SELECT count(*) FILTER (is_sound AND turn > list_min(turns) AND NOT list_contains(turns, turn)) AS loads_without,
           max_by(file_path, turn) FILTER (is_sound) = last_file AS is_current, max_by(status, turn) AS latest_status
    FROM extract_files AS f JOIN load_raw_files USING (file_path, dataset) WHERE f.dataset = s.dataset
)
