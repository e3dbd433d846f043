SELECT DISTINCT ON (branch_id, part_id) branch_id, part_id,
       if(read_int(c03) > read_int(c04), NULL, read_int(c03)) AS safety_stock_qty, read_int(c04) AS reorder_point_qty,
       if(read_int(c05) < read_int(c04), NULL, read_int(c05)) AS max_qty, service_level_target,
       DATE '2026-01-01' AS effective_date, trimmed(c07) AS approved_by, c08 AS planner_comment, source_cell
FROM placed_targets JOIN clean_parts USING (part_id) LEFT JOIN clean_inventory_policy USING (part_category, criticality)
WHERE branch_id IS NOT NULL ORDER BY sheet_name, excel_row
