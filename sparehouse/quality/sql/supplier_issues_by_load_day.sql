WITH compared AS (
    SELECT *, supplier_id IN (SELECT supplier_id FROM typed_parts UNION SELECT supplier_id FROM typed_purchases)
        AS is_used
    FROM suppliers_by_load_day
)
SELECT rule_id, load_day, is_latest, row_no, supplier_id AS record_key, related::VARCHAR AS related_key,
       coalesce(shown, '(missing)') AS failed_value
FROM compared AS r, LATERAL (VALUES
    ('M-SU-01', raw.supplier_name, survivor, survivor != supplier_id),
    ('M-SU-02', raw.lead_time_days, NULL, raw.lead_time_days IS NULL),
    ('M-SU-03', raw.lead_time_days, NULL, raw.lead_time_days IS NOT NULL AND read_int(raw.lead_time_days) IS NULL),
    ('M-SU-04', raw.lead_time_days, NULL, read_int(raw.lead_time_days) <= 0),
    ('M-SU-05', raw.on_time_delivery_pct, NULL,
     raw.on_time_delivery_pct IS NOT NULL AND (on_time BETWEEN 0 AND 100) IS NOT TRUE),
    ('M-SU-06', raw.supplier_tier, NULL, (rtrim(raw.supplier_tier, ' ') = tier) IS NOT TRUE),
    ('M-SU-07', raw.state, NULL, raw.state NOT SIMILAR TO '[A-Z][A-Z]'),
    ('M-SU-08', raw.is_active, NULL, read_flag(raw.is_active) = 'N' AND is_used)
) AS checks (rule_id, shown, related, fails)
WHERE fails
