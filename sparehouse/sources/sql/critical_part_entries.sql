SELECT *, part_number_key(c01) AS number_key, split_part(c01, '/', 1) AS first_number
FROM sheet_rows AS entry
WHERE workbook = 'critical_parts' AND excel_row >= 4 AND NOT EXISTS (
    SELECT 1 FROM sheet_rows AS above
    WHERE above.workbook = entry.workbook AND above.sheet_name = entry.sheet_name
      AND above.excel_row <= entry.excel_row AND starts_with(above.c01, repeat('-', 3))
)
