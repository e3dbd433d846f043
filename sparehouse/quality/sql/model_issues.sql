WITH compared AS (
    SELECT *, category_id IN (SELECT category_id FROM typed_hierarchy WHERE record_type = 'category') AS is_placed,
           (SELECT min(product_id) FROM typed_hierarchy AS o
            WHERE o.record_type = 'product' AND o.model_key = p.model_key) AS lowest
    FROM typed_hierarchy AS p WHERE record_type = 'product'
)
SELECT rule_id, row_no, coalesce(product_id, '(missing)') AS record_key, related::VARCHAR AS related_key,
       coalesce(shown, '(missing)') AS failed_value
FROM compared AS r, LATERAL (VALUES
    ('M-PR-01', raw.product_name, NULL,
     is_padded(raw.product_name) OR NOT regexp_matches(raw.product_name, '^TOR [0-9A-Z]')),
    ('M-PR-02', raw.criticality, NULL, raw.criticality IS NULL),
    ('M-PR-03', raw.criticality, NULL, rtrim(raw.criticality, ' ') NOT IN ('High', 'Medium', 'Low')),
    ('M-PR-04', raw.product_category_id, NULL, is_placed IS NOT TRUE),
    ('M-PR-05', raw.product_name, lowest, lowest < product_id)
) AS checks (rule_id, shown, related, fails)
WHERE fails
