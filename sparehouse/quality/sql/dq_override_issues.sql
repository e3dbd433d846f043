SELECT rule_id, row_no, source_cell AS record_key, related::VARCHAR AS related_key,
       coalesce(shown, '(missing)') AS failed_value
FROM override_entries AS r, LATERAL (VALUES
    ('S-FO-01', c03, NULL, c03 IS NULL),
    ('S-FO-02', c07, NULL, (percentage BETWEEN -100 AND 100) IS NOT TRUE),
    ('S-FO-03', c02, first_submission, first_submission IS NOT NULL),
    ('S-FO-04', c06, NULL, NOT regexp_matches(c06, '[12][0-9]{3}'))
) AS checks (rule_id, shown, related, fails)
WHERE fails
