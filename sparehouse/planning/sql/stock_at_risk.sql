WITH promised AS MATERIALIZED (
    SELECT branch_id, part_id, list({qty: qty_open, days: date_of_key(promised_date_key) - DATE '2026-09-30'}) AS orders
    FROM fact_purchase_lines GROUP BY ALL
), supplied AS MATERIALIZED (
    SELECT branch_id, part_id, lead_time_days, demand_90d,
           (on_hand_qty + in_transit_qty
            + coalesce(list_sum([o.qty FOR o IN orders IF o.days <= lead_time_days]), 0))::BIGINT AS supply_qty,
           priority IS NOT NULL AS is_critical_part
    FROM closing_stock
    LEFT JOIN clean_suppliers ON supplier_id = primary_supplier_id
    LEFT JOIN promised USING (branch_id, part_id)
    LEFT JOIN clean_critical_parts USING (part_id)
)
SELECT branch_id, part_id, lead_time_days, supply_qty, demand_90d * lead_time_days / 90 AS lead_demand_qty,
       (demand_90d * lead_time_days - 90 * supply_qty + 89) // 90 AS shortage_qty, is_critical_part
FROM supplied WHERE 90 * supply_qty < demand_90d * lead_time_days
