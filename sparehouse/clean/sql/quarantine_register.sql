-- The wording of the reasons is left out.
SELECT 'clean_product_families' AS clean_table, '(missing)' AS record_key, 'M-PF-02' AS reason_rule_id
FROM typed_hierarchy WHERE record_type = 'family' AND family_id IS NULL
UNION ALL SELECT 'clean_product_families', family_id, 'CLEAN-01' FROM family_records WHERE code IS NULL
UNION ALL SELECT 'clean_equipment', equipment_id, 'M-EQ-07'
          FROM (SELECT DISTINCT ON (equipment_id) * FROM typed_equipment ORDER BY row_no)
          WHERE first_holder < equipment_id
UNION ALL SELECT 'clean_sales_lines', sales_order_id || '-' || so_line, 'CLEAN-02' FROM repaired_sales WHERE is_held
UNION ALL SELECT 'clean_demand_lines', demand_id, 'CLEAN-03' FROM repaired_demand WHERE is_held
UNION ALL SELECT 'clean_receipt_lines', line_key, held_for FROM repaired_receipts WHERE held_for IS NOT NULL
UNION ALL SELECT 'clean_inventory_transactions', txn_id, 'CLEAN-05'
          FROM repaired_postings WHERE branch_id IS NULL OR part_id IS NULL OR qty IS NULL
UNION ALL SELECT 'clean_safety_stock_targets', source_cell, if(part_id IS NULL, 'B-SS-06', 'CLEAN-06')
          FROM placed_targets WHERE part_id IS NULL OR branch_id IS NULL
UNION ALL SELECT 'clean_supplier_exceptions', source_cell, 'B-SX-02' FROM sheet_rows
          WHERE workbook = 'supplier_exceptions' AND excel_row >= 4 AND (c02 LIKE '%/%' OR c02 ILIKE '% and %')
UNION ALL SELECT 'clean_critical_parts', source_cell, 'CLEAN-07'
          FROM critical_part_entries
          ANTI JOIN surviving_numbers ON canonical_number = canonical_part_number(first_number)
UNION ALL SELECT 'clean_forecast_overrides', source_cell, held_for FROM placed_overrides WHERE held_for IS NOT NULL
UNION ALL SELECT 'clean_weather_alerts', id, 'X-WA-01' FROM latest_alerts WHERE is_test
