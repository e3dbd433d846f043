SELECT *, CASE WHEN c07 NOT LIKE '%\%' ESCAPE '\' AND abs(read_number(bare)) < 1
               THEN read_number(bare) * 100 ELSE read_number(bare) END AS percentage,
       CASE WHEN row_number() OVER same > 1 THEN first_value(source_cell) OVER same END AS first_submission
FROM (SELECT *, regexp_replace(c07, '%$', '') AS bare FROM sheet_rows)
WHERE workbook = 'forecast_overrides' AND excel_row >= 2
WINDOW same AS (
    PARTITION BY upper(c02), upper(c03), upper(c04), upper(c05), upper(c06) ORDER BY read_int(c01) NULLS LAST, row_no
)
