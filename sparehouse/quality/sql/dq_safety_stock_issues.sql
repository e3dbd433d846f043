WITH compared AS (
    SELECT *, number_key IN (SELECT number_key FROM typed_parts) AS has_part,
           (SELECT arg_min(source_cell, excel_row) FROM safety_stock_entries AS o
            WHERE o.sheet_name = e.sheet_name AND o.branch = e.branch AND o.number_key = e.number_key
              AND o.excel_row < e.excel_row) AS earlier
    FROM safety_stock_entries AS e
)
SELECT rule_id, row_no, source_cell AS record_key, related::VARCHAR AS related_key,
       coalesce(shown, '(missing)') AS failed_value
FROM compared AS r, LATERAL (VALUES
    ('B-SS-01', c03, NULL, c03 IS NOT NULL AND read_int(c03) IS NULL),
    ('B-SS-02', c03, NULL, c03 IS NULL),
    ('B-SS-03', c03, NULL, read_int(c03) > read_int(c04)),
    ('B-SS-04', c05, NULL, read_int(c05) < read_int(c04)),
    ('B-SS-05', c02, NULL, NOT is_part_number(c02)),
    ('B-SS-06', c02, NULL, has_part IS NOT TRUE),
    ('B-SS-07', c02, earlier, earlier IS NOT NULL),
    ('B-SS-08', c08, NULL, c08 IS NOT NULL)
) AS checks (rule_id, shown, related, fails)
WHERE fails
