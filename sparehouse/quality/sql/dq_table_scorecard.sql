SELECT source, max(records_evaluated) AS records, count(DISTINCT record_key) AS records_with_issues,
       count(DISTINCT record_key) FILTER (severity = 'High') AS records_with_high_issues,
       count(record_key) FILTER (severity = 'High') AS high_issues,
       (round(10000 * (records - records_with_issues) / nullif(records, 0)) / 10000)::DECIMAL(8, 4) AS dq_score
FROM run_quality_checks JOIN rule_list USING (rule_id, source) LEFT JOIN all_issues USING (rule_id, source)
GROUP BY source
