SELECT i.dataset AS series_id, read_iso_date(raw_date) AS observation_date,
       round(read_number(raw_value), 4)::DECIMAL(18, 4) AS value,
       about[1] AS series_name, about[2] AS category, about[3] AS geography, about[4] AS frequency, about[5] AS units,
       retrieved_at
FROM feed_items AS i
JOIN (
    SELECT file_path, json_extract_string(body, ['series_name', 'category', 'geography', 'frequency', 'units']) AS about
    FROM feed_files
) USING (file_path)
WHERE feed = 'indicator' AND observation_date IS NOT NULL AND value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY i.dataset, raw_date ORDER BY place) = 1
