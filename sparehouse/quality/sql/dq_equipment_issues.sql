WITH compared AS (
    SELECT *, nullif(rtrim(raw.home_branch_id, ' '), '') IN (SELECT rtrim(branch_id, ' ') FROM branch_master)
        AS has_branch
    FROM typed_equipment
)
SELECT rule_id, row_no, coalesce(equipment_id, '(missing)') AS record_key, related::VARCHAR AS related_key,
       coalesce(shown, '(missing)') AS failed_value
FROM compared AS r, LATERAL (VALUES
    ('M-EQ-01', raw.home_branch_id, NULL, has_branch IS NOT TRUE),
    ('M-EQ-02', raw.serial_number, NULL, raw.serial_number IS NULL),
    ('M-EQ-03', raw.serial_number, NULL,
     is_padded(raw.serial_number) OR raw.serial_number != upper(raw.serial_number)),
    ('M-EQ-04', raw.service_meter_hours, NULL, meter_hours < 0),
    ('M-EQ-05', raw.model_year, NULL, (model_year BETWEEN 1990 AND 2027) IS NOT TRUE),
    ('M-EQ-06', raw.equipment_model, NULL, NOT regexp_matches(raw.equipment_model, '^TOR [0-9A-Z]')),
    ('M-EQ-07', raw.serial_number, first_holder, first_holder < equipment_id)
) AS checks (rule_id, shown, related, fails)
WHERE fails
