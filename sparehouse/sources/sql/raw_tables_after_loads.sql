WITH last_records AS (
    SELECT dataset, file_path, number, csv_fields(line) AS fields
    FROM (SELECT * FROM extract_files WHERE is_sound QUALIFY turn = max(turn) OVER (PARTITION BY dataset)),
         unnest(records[2:]) WITH ORDINALITY AS lines (line, number)
)
SELECT r.dataset, number AS record_number, known.name AS column_name, nullif(fields[own.place], '') AS value,
       r.file_path AS source_file
FROM last_records AS r
JOIN (SELECT DISTINCT dataset, name FROM extract_columns) AS known ON known.dataset = r.dataset
LEFT JOIN extract_columns AS own ON own.file_path = r.file_path AND own.name = known.name
