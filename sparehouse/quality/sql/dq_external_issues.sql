SELECT 'X-EI-01' AS rule_id, coalesce(dataset || '|' || raw_date, '(missing)') AS record_key,
       coalesce(nullif(raw_value, ''), '(missing)') AS failed_value
FROM feed_items WHERE feed = 'indicator' AND read_number(raw_value) IS NULL
UNION ALL
SELECT 'X-EI-02', dataset, latest::VARCHAR
FROM feed_files JOIN (SELECT file_path, max(read_iso_date(raw_date)) AS latest FROM feed_items GROUP BY ALL)
    USING (file_path)
WHERE feed = 'indicator' AND retrieved_at::DATE - latest > if(json_extract_string(body, 'frequency') = 'Weekly', 21, 75)
UNION ALL
SELECT 'X-WA-01', id, event FROM latest_alerts WHERE is_test
UNION ALL
SELECT 'X-SE-01', event_id::VARCHAR, begin_datetime || ' to ' || end_datetime
FROM clean_storm_events WHERE begin_datetime > end_datetime
