SELECT row_no, workbook, sheet_name, excel_row, row_fill_color, sheet_name || '!' || excel_row AS source_cell,
       nullif(COLUMNS('^c[0-9]+$'), '')
FROM planner_sheets
