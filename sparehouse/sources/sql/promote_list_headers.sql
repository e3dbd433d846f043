WITH cells AS (
    SELECT sheet_name, excel_row, row_no, value, place::INT AS place, list_count(row_cells) > 0 AS is_filled
    FROM (SELECT *, list_value(*COLUMNS('^c[0-9]+$')) AS row_cells FROM sheet_rows
        WHERE workbook = 'forecast_overrides'),
         unnest(row_cells) WITH ORDINALITY AS listed (value, place)
), headers AS (
    SELECT sheet_name, place, column_identifier(title) AS base,
           row_number() OVER (PARTITION BY sheet_name, column_identifier(title) ORDER BY place) AS nth
    FROM (SELECT *, coalesce(value, 'column_' || place) AS title FROM cells WHERE excel_row = 1)
)
SELECT sheet_name, dense_rank() OVER (PARTITION BY sheet_name ORDER BY excel_row, row_no) AS record_number,
       place AS column_number, if(nth = 1, base, base || '_' || nth) AS column_name, value
FROM cells JOIN headers USING (sheet_name, place)
WHERE excel_row > 1 AND is_filled
