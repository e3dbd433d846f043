WITH compared AS (
    SELECT file_path, dataset, content, is_sound, len(records) - 1 AS size,
           (SELECT list(name) FROM extract_columns AS c WHERE c.file_path = f.file_path) AS own,
           (SELECT list(DISTINCT name) FROM extract_columns AS c WHERE c.dataset = f.dataset AND c.turn < f.turn)
               AS earlier
    FROM extract_files AS f
), drift AS (
    SELECT *, list_sort([n FOR n IN own IF NOT list_contains(coalesce(earlier, own), n)]) AS added,
           list_sort([n FOR n IN coalesce(earlier, own) IF NOT list_contains(own, n)]) AS missing
    FROM compared
)
SELECT file_path, dataset, sha256(content) AS file_sha256,
       CASE WHEN NOT is_sound THEN 'failed' WHEN len(added) + len(missing) > 0 THEN 'warning' ELSE 'ok' END AS status,
       if(is_sound, size, NULL) AS rows_loaded,
       if(is_sound, coalesce(array_to_string(added, ','), ''), NULL) AS added_columns,
       if(is_sound, coalesce(array_to_string(missing, ','), ''), NULL) AS missing_columns
FROM drift
