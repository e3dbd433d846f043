WITH opened AS (
    SELECT *, CASE WHEN feed != 'storm' AND json_valid(content) THEN content::JSON END AS body,
           CASE WHEN feed = 'storm' THEN csv_records(content) END AS lines, lines[1] AS header,
           regexp_extract(file_path, '_d([0-9]{4})_c([0-9]{8})\.csv$', ['year', 'edition']) AS named
    FROM landed_files WHERE feed IN ('indicator', 'fuel', 'storm', 'alert')
), listed AS (
    SELECT *, CASE feed WHEN 'indicator' THEN json_extract(body, '$.observations')
                        WHEN 'fuel' THEN json_extract(body, '$.response.data')
                        ELSE json_extract(body, '$.features') END AS items,
           CASE WHEN json_type(items) = 'ARRAY' THEN json_array_length(items)::BIGINT
                WHEN list_contains(csv_fields(header), 'EVENT_ID') AND named.year != '' THEN len(lines) - 1 END AS size
    FROM opened
)
SELECT *, CASE WHEN size IS NULL THEN 'failed'
               WHEN feed = 'alert' THEN 'ok'
               WHEN feed != 'storm' AND row_number() OVER retrievals = 1 THEN 'ok'
               WHEN feed = 'storm' AND named.year >= '2023' AND row_number() OVER editions = 1 THEN 'ok'
               ELSE 'skipped' END AS status
FROM listed
WINDOW retrievals AS (PARTITION BY feed, dataset, size IS NULL ORDER BY retrieved_at DESC, file_path DESC),
       editions AS (PARTITION BY feed, dataset, named.year, size IS NULL ORDER BY named.edition DESC, file_path DESC)
