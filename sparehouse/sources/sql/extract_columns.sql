SELECT dataset, file_path, turn, if(nth = 1, base, base || '_' || nth) AS name, min(place) AS place
FROM (
    SELECT *, column_identifier(cell) AS base,
           row_number() OVER (PARTITION BY file_path, column_identifier(cell) ORDER BY place) AS nth
    FROM (SELECT dataset, file_path, turn, records[1] AS header FROM extract_files WHERE is_sound),
         unnest(csv_fields(header)) WITH ORDINALITY AS cells (cell, place)
)
GROUP BY ALL
