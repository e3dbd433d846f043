SELECT dataset, json_extract(item, '$.properties') AS properties, json_extract_string(properties, '$.id') AS id,
       json_extract_string(properties, '$.event') AS event, coalesce(upper(event) LIKE '%TEST%', false) AS is_test
FROM feed_items WHERE feed = 'alert' AND id != ''
QUALIFY row_number() OVER (PARTITION BY id, dataset ORDER BY retrieved_at DESC, file_path DESC, place) = 1
