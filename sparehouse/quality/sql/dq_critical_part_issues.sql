WITH compared AS (
    SELECT *, (SELECT raw.part_description FROM typed_parts AS p WHERE p.number_key = e.number_key
               ORDER BY part_id NULLS LAST, p.row_no LIMIT 1) AS description,
           (SELECT source_cell FROM critical_part_entries AS o WHERE o.number_key = e.number_key
            ORDER BY excel_row, sheet_name LIMIT 1) AS earliest
    FROM critical_part_entries AS e
)
SELECT rule_id, row_no, source_cell AS record_key, related::VARCHAR AS related_key,
       coalesce(shown, '(missing)') AS failed_value
FROM compared AS r, LATERAL (VALUES
    ('B-CP-01', c01, NULL, c01 LIKE '%/%' OR c01 LIKE '%,%'),
    ('B-CP-02', c01, NULL, c01 NOT LIKE '%/%' AND NOT is_part_number(c01)),
    ('B-CP-03', c02, NULL, rtrim(c02, ' ') != rtrim(description, ' ')),
    ('B-CP-04', c03, NULL, c03 LIKE '%,%'),
    ('B-CP-05', c04, NULL, (rtrim(c04, ' ') IN ('ALL', 'Southwest')) IS NOT TRUE),
    ('B-CP-06', c01, earliest, c01 NOT LIKE '%/%' AND earliest != source_cell)
) AS checks (rule_id, shown, related, fails)
WHERE fails
