WITH cells AS (
    SELECT row_no, source_cell, n, row_cells[n] AS value, row_cells[n + 1] AS next_value,
           read_id(value) IN (SELECT read_id(part_category) FROM part_master) AS is_category
    FROM (SELECT *, list_value(*COLUMNS('^c[0-9]+$')) AS row_cells FROM sheet_rows), unnest(range(1, 14)) AS numbers (n)
    WHERE workbook = 'inventory_policy' AND excel_row BETWEEN 6 AND 17
)
SELECT rule_id, row_no, printf('c%02d', n) AS cell, source_cell AS record_key,
       coalesce(value, '(missing)') AS failed_value
FROM cells, LATERAL (VALUES
    ('B-IP-01', n = 1 AND is_category IS NOT TRUE),
    ('B-IP-02', n > 1 AND read_number(value) IS NULL),
    ('B-IP-03', n IN (2, 6, 10) AND read_number(value) NOT BETWEEN 0.5 AND 1),
    ('B-IP-04', n IN (4, 8, 12) AND read_number(value) > read_number(next_value))
) AS checks (rule_id, fails)
WHERE fails
