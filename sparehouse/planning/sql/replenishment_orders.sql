SELECT branch_id, part_id, primary_supplier_id AS supplier_id, position_qty, reorder_point_qty,
       greatest(ceil(demand_90d * CASE WHEN unit_cost_usd < 200 THEN 30 WHEN unit_cost_usd < 2000 THEN 21
           ELSE 10 END / 90),
                1)::BIGINT AS lot_qty,
       ((reorder_point_qty - position_qty) // lot_qty + 1) * lot_qty AS order_qty,
       if(backorder_qty > 0, 'Emergency', 'Stock') AS order_type,
       (order_qty * unit_cost_usd)::DECIMAL(28, 2) AS order_value_usd
FROM closing_stock WHERE is_below_reorder_point
