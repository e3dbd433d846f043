WITH compared AS (
    SELECT *, raw.branch_name AS name,
           (SELECT min(branch_id) FROM typed_branches AS o WHERE o.name_key = b.name_key) AS lowest
    FROM typed_branches AS b
)
SELECT rule_id, row_no, coalesce(branch_id, '(missing)') AS record_key, related::VARCHAR AS related_key,
       coalesce(shown, '(missing)') AS failed_value
FROM compared AS r, LATERAL (VALUES
    ('M-BR-01', raw.region, NULL, raw.region IS NULL),
    ('M-BR-02', raw.region, NULL, rtrim(raw.region, ' ') NOT IN ('East', 'North', 'Central', 'Southwest')),
    ('M-BR-03', raw.state, NULL, raw.state NOT SIMILAR TO '[A-Z][A-Z]'),
    ('M-BR-04', name, NULL,
     is_padded(name) OR (length(name) > 3 AND name = upper(name)) OR upper(name) LIKE '% BRANCH'),
    ('M-BR-05', name, lowest, lowest < branch_id),
    ('M-BR-06', raw.open_date, NULL, raw.open_date IS NOT NULL AND leading_iso_date(raw.open_date) IS NULL),
    ('M-BR-07', raw.is_active, NULL, is_active = 'N')
) AS checks (rule_id, shown, related, fails)
WHERE fails
