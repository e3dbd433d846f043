SELECT *, upper(trimmed(block)) AS branch, part_number_key(c02) AS number_key
FROM (
    SELECT *, last_value(c01 IGNORE NULLS) OVER (PARTITION BY sheet_name ORDER BY excel_row) AS block
    FROM sheet_rows WHERE workbook = 'safety_stock_final'
)
WHERE excel_row > 4 AND c02 IS NOT NULL AND coalesce(upper(c01) NOT LIKE 'TOTAL %', true)
