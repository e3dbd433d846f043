WITH compared AS (
    SELECT *, raw.part_description AS description,
           supplier_id IN (SELECT supplier_id FROM typed_suppliers) AS has_supplier,
           (SELECT min(part_id) FROM typed_parts AS o WHERE o.number_key = p.number_key) AS lowest
    FROM typed_parts AS p
)
SELECT rule_id, row_no, coalesce(part_id, '(missing)') AS record_key, related::VARCHAR AS related_key,
       coalesce(shown, '(missing)') AS failed_value
FROM compared AS r, LATERAL (VALUES
    ('M-PT-01', raw.part_number, NULL, is_part_number(raw.part_number) IS NOT TRUE),
    ('M-PT-02', description, NULL, description != upper(description) OR regexp_matches(description, '  |FLTR|ASSY')),
    ('M-PT-03', raw.part_category, NULL, raw.part_category IS NULL),
    ('M-PT-04', raw.criticality, NULL, raw.criticality IS NULL),
    ('M-PT-05', raw.unit_cost_usd, NULL, raw.unit_cost_usd IS NULL OR unit_cost_usd <= 0),
    ('M-PT-06', raw.unit_cost_usd, NULL, raw.unit_cost_usd IS NOT NULL AND read_number(raw.unit_cost_usd) IS NULL),
    ('M-PT-07', raw.primary_supplier_id, NULL, has_supplier IS NOT TRUE),
    ('M-PT-08', raw.unit_of_measure, NULL, (rtrim(raw.unit_of_measure, ' ') IN ('EA', 'GAL')) IS NOT TRUE),
    ('M-PT-09', raw.created_date, NULL, raw.created_date IS NOT NULL AND leading_iso_date(raw.created_date) IS NULL),
    ('M-PT-10', raw.part_number, lowest, lowest < part_id),
    ('M-PT-11', description, NULL, upper(description) LIKE '%SUPERSEDED%' AND read_flag(raw.is_active) = 'Y')
) AS checks (rule_id, shown, related, fails)
WHERE fails
