SELECT rule_id,
       row_number() OVER (PARTITION BY rule_id ORDER BY record_key, related_key NULLS FIRST, i.failed_value)::INT
           AS example_no,
       dense_rank() OVER (ORDER BY records_failed DESC, rule_id)::INT AS rule_rank,
       records_failed, record_key, related_key, left(i.failed_value, 400) AS failed_value
FROM (SELECT *, count(*) OVER (PARTITION BY rule_id) AS records_failed FROM all_issues) AS i
QUALIFY example_no <= 10
