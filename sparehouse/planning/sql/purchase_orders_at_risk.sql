WITH lasting AS (
    SELECT branch_id, part_id, greatest(on_hand_qty, 0) * 90 // demand_90d AS days_left
    FROM closing_stock WHERE demand_90d > 0
)
SELECT po_number, po_line, branch_id, part_id, supplier_id, qty_open, date_of_key(promised_date_key) AS promised_date,
       CASE WHEN days_left <= DATE '9999-12-31' - DATE '2026-09-30'
            THEN DATE '2026-09-30' + days_left::INT END AS stockout_date,
       CASE WHEN promised_date < '2026-09-30' THEN 'overdue'
            WHEN stockout_date < promised_date THEN 'stockout_first' END AS risk,
       part_id IN (SELECT part_id FROM clean_critical_parts) AS is_critical_part
FROM fact_purchase_lines LEFT JOIN lasting USING (branch_id, part_id)
WHERE line_status != 'Closed' AND risk IS NOT NULL
