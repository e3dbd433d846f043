SELECT feed, dataset, file_path, retrieved_at, item, place, json_extract_string(item, '$.value') AS raw_value,
       nullif(json_extract_string(item, if(feed = 'fuel', '$.period', '$.date')), '') AS raw_date
FROM (SELECT * FROM feed_files WHERE status = 'ok' AND feed != 'storm'),
     unnest(json_extract(items, '$[*]')) WITH ORDINALITY AS listed (item, place)
