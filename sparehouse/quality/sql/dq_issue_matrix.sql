SELECT dq_dimension, severity, count(*) AS issues, count(DISTINCT rule_id) AS failing_rules
FROM all_issues JOIN rule_list USING (rule_id) GROUP BY ALL
