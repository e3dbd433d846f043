SELECT *, CASE WHEN dq_score >= 0.98 THEN 'Green' WHEN dq_score >= 0.95 THEN 'Amber'
               WHEN dq_score < 0.95 THEN 'Red' END AS status,
       CASE WHEN high_issues = 0 THEN 'Green' WHEN high_issues <= 10 THEN 'Amber' ELSE 'Red' END AS high_issue_status
FROM (
    SELECT MAP {'M': 'Master Data', 'E': 'ERP', 'B': 'Business Files', 'S': 'SharePoint', 'X': 'External'}[source[1]]
               AS source_system,
           sum(t.records)::BIGINT AS records, sum(t.records_with_issues)::BIGINT AS records_with_issues,
           sum(t.high_issues)::BIGINT AS high_issues,
           (round(10000 * sum(t.records - t.records_with_issues) / nullif(sum(t.records), 0)) / 10000)::DECIMAL(8, 4)
               AS dq_score
    FROM dq_table_scorecard AS t GROUP BY 1
)
