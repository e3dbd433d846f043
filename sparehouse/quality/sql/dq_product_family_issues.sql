WITH families AS (
    SELECT *, replace(name_key(raw.product_family_name), ' ', '') AS squashed
    FROM typed_hierarchy WHERE record_type = 'family'
), compared AS (
    SELECT *, (SELECT min(family_id) FROM families AS o
               WHERE o.squashed = f.squashed OR (length(f.squashed) >= 5 AND starts_with(o.squashed, f.squashed)))
                   AS lowest
    FROM families AS f
)
SELECT rule_id, row_no, coalesce(family_id, '(missing)') AS record_key, related::VARCHAR AS related_key,
       coalesce(shown, '(missing)') AS failed_value
FROM compared AS r, LATERAL (VALUES
    ('M-PF-01', raw.product_family_name, lowest, lowest < family_id),
    ('M-PF-02', raw.product_family_id, NULL, family_id IS NULL),
    ('M-PF-03', raw.business_segment, NULL, raw.business_segment IS NULL),
    ('M-PF-04', raw.business_segment, NULL,
     rtrim(raw.business_segment, ' ') NOT IN ('Building', 'Resources', 'Energy')),
    ('M-PF-05', raw.business_segment, NULL,
     raw.product_family_name ILIKE '%mining%' AND upper(trim(raw.business_segment, ' ')) != 'RESOURCES'),
    ('M-PF-06', raw.is_active, NULL, rtrim(raw.is_active, ' ') IS DISTINCT FROM 'Y'),
    ('M-PF-07', raw.planning_owner, NULL, raw.planning_owner IS NULL)
) AS checks (rule_id, shown, related, fails)
WHERE fails
