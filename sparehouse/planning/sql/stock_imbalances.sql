SELECT branch_id, part_id, coalesce(unit_cost_usd, 0) AS cost, backorder_qty + coalesce(shortage_qty, 0) AS need,
       if(need > 0, 0, excess_qty) AS spare
FROM closing_stock LEFT JOIN stock_at_risk USING (branch_id, part_id)
