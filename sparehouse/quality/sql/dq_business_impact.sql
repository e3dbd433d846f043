WITH touched (source, record_key, row_no, amount, branch_id, is_other) AS (
    SELECT 'M-SU', supplier_id, row_no, line_value_usd::DECIMAL(28, 2), NULL, false FROM typed_purchases
    UNION SELECT 'M-SU', supplier_id, row_no, NULL, NULL, true FROM typed_parts
    UNION SELECT 'M-PT', part_id, row_no, extended_price_usd, branch_id, false FROM typed_sales
    UNION SELECT 'M-PT', part_id, row_no, NULL, NULL, true FROM typed_purchases
    UNION SELECT 'M-BR', branch_id, row_no, extended_price_usd, NULL, false FROM typed_sales
    UNION SELECT 'M-EQ', equipment_id, s.row_no, NULL, NULL, false
          FROM typed_sales AS s JOIN typed_equipment
              AS e ON read_id(s.raw.equipment_serial) = read_id(e.raw.serial_number)
    UNION SELECT 'M-PR', product_id, row_no, NULL, NULL, false FROM typed_parts
    UNION SELECT 'E-SO', line_key, row_no, extended_price_usd, NULL, false FROM typed_sales
    UNION SELECT 'E-PO', line_key, row_no, line_value_usd, NULL, false FROM typed_purchases
    UNION SELECT 'E-GR', line_key, row_no, qty_received * unit_cost_usd, NULL, false FROM typed_receipts
    UNION SELECT 'E-DM', demand_id, row_no, qty_demanded, NULL, false FROM typed_demand
    UNION SELECT 'E-IT', txn_id, row_no, abs(qty) * unit_cost_usd, NULL, false FROM typed_postings
), hits AS (
    SELECT DISTINCT rule_id, source, t.row_no, amount, branch_id, is_other
    FROM all_issues LEFT JOIN touched AS t USING (source, record_key)
    WHERE source IN ('M-SU', 'M-PT', 'M-BR', 'M-EQ', 'M-PR') OR source LIKE 'E-%'
)
SELECT rule_id, count(*) FILTER (NOT is_other) AS rows_touched, sum(amount)::DECIMAL(28, 2) AS amount,
       CASE WHEN source IN ('M-SU', 'M-PT') THEN count(*) FILTER (is_other) END AS other_rows_touched,
       CASE WHEN source = 'M-PT' THEN count(DISTINCT branch_id) END AS branches
FROM hits GROUP BY rule_id, source
