WITH compared AS (
    SELECT *, raw.product_category_name AS name,
           family_id IN (SELECT record_key FROM dq_product_family_issues WHERE rule_id = 'M-PF-01') AS is_doubled
    FROM typed_hierarchy
    LEFT JOIN (
        SELECT family_id, true AS is_known, bool_or(raw.product_family_name NOT ILIKE '%mining%') AS has_other_name
        FROM typed_hierarchy WHERE record_type = 'family' GROUP BY family_id
    ) USING (family_id)
    WHERE record_type = 'category'
)
SELECT rule_id, row_no, coalesce(category_id, '(missing)') AS record_key, related::VARCHAR AS related_key,
       coalesce(shown, '(missing)') AS failed_value
FROM compared AS r, LATERAL (VALUES
    ('M-PC-01', raw.product_family_id, NULL, family_id IS NULL),
    ('M-PC-02', raw.product_family_id, NULL, family_id IS NOT NULL AND is_known IS NULL),
    ('M-PC-03', raw.product_family_id, NULL, is_doubled),
    ('M-PC-04', raw.product_family_id, NULL, name ILIKE '%mining%' AND has_other_name),
    ('M-PC-05', name, NULL, contains(name, '(') OR is_padded(name) OR (length(name) <= 4 AND name = upper(name)))
) AS checks (rule_id, shown, related, fails)
WHERE fails
