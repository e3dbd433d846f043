SELECT DISTINCT ON (numbered_part) numbered_part AS part_id,
       nullif(trim(split_part(c03, ',', 1), ' '), '') AS equipment_model,
       CASE WHEN coalesce(upper(trimmed(c04)), 'ALL') IN ('ALL', 'ALL BRANCHES') THEN 'ALL'
            WHEN upper(trimmed(c04)) IN ('SOUTHWEST', 'SW ONLY') THEN 'Southwest' END AS scope,
       if(upper(row_fill_color) LIKE '%FF9999', 'P1', 'P2') AS priority, c05 AS reason, c06 AS added_by,
       read_date(c07) AS added_date, source_cell
FROM critical_part_entries JOIN surviving_numbers ON canonical_number = canonical_part_number(first_number)
ORDER BY excel_row, sheet_name
