WITH compared AS (
    SELECT *, rtrim(c02, ' ') IN (SELECT source_supplier_name FROM supplier_crosswalk
                                  WHERE supplier_id = source_supplier_id) AS is_exact
    FROM sheet_rows WHERE workbook = 'supplier_exceptions' AND excel_row >= 4
)
SELECT rule_id, row_no, source_cell AS record_key, related::VARCHAR AS related_key,
       coalesce(shown, '(missing)') AS failed_value
FROM compared AS r, LATERAL (VALUES
    ('B-SX-01', c02, NULL, is_exact IS NOT TRUE),
    ('B-SX-02', c02, NULL, c02 LIKE '%/%' OR c02 ILIKE '% and %'),
    ('B-SX-03', c05, NULL, c03 NOT ILIKE '%combined%' AND leading_iso_date(c05) IS NULL),
    ('B-SX-04', c06, NULL,
     c03 NOT ILIKE '%combined%' AND (c06 IS NULL OR upper(c06) IN ('TBD', 'ASAP') OR c06 ILIKE '%waiting%')),
    ('B-SX-05', c09, NULL, (rtrim(c09, ' ') IN ('Open', 'Closed')) IS NOT TRUE)
) AS checks (rule_id, shown, related, fails)
WHERE fails
