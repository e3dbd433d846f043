WITH covered AS (
    SELECT rule_id, source, severity, unnest([dq_dimension, 'Overall']) AS dq_dimension FROM rule_list
), sizes AS (
    SELECT dq_dimension, sum(rules)::BIGINT AS rules, sum(records)::BIGINT AS records
    FROM (
        SELECT dq_dimension, source, count(*) AS rules, max(records_evaluated) AS records
        FROM covered JOIN run_quality_checks USING (rule_id, source) GROUP BY ALL
    )
    GROUP BY ALL
), flaws AS (
    SELECT dq_dimension, count(DISTINCT source || '|' || record_key) AS records_with_issues,
           count(record_key) FILTER (severity = 'High') AS high_issues
    FROM covered LEFT JOIN all_issues USING (rule_id, source) GROUP BY ALL
)
SELECT dq_dimension, rules, records, records_with_issues,
       (round(10000 * (records - records_with_issues) / nullif(records, 0)) / 10000)::DECIMAL(8, 4) AS dq_score,
       CASE WHEN dq_score >= 0.98 THEN 'Green' WHEN dq_score >= 0.95 THEN 'Amber' WHEN dq_score < 0.95 THEN 'Red' END
           AS score_status,
       high_issues,
       CASE WHEN high_issues = 0 THEN 'Green' WHEN high_issues <= 10 THEN 'Amber' ELSE 'Red' END AS high_issue_status
FROM sizes JOIN flaws USING (dq_dimension)
