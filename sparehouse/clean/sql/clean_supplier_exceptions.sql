SELECT source_cell, firm AS supplier_id, source_supplier_name AS supplier_name, c03 AS issue, c04 AS impacted_category,
       read_date(c05) AS start_date, read_date(c06) AS expected_resolution, c07 AS impact,
       CASE WHEN upper(trimmed(c09)) IN ('OPEN', 'IN PROGRESS', 'OPEN?') THEN 'Open'
            WHEN upper(trimmed(c09)) IN ('CLOSED', 'RESOLVED', 'DONE') THEN 'Closed' END AS status, c08 AS owner
FROM (SELECT *, name_key(c02) AS typed_key FROM sheet_rows)
LEFT JOIN (
    SELECT name_key AS typed_key, arg_min(supplier_id, source_supplier_id) AS firm FROM supplier_crosswalk GROUP BY ALL
) USING (typed_key)
LEFT JOIN supplier_crosswalk ON source_supplier_id = firm
WHERE workbook = 'supplier_exceptions' AND excel_row >= 4 AND NOT coalesce(c02 LIKE '%/%' OR c02 ILIKE '% and %', false)
