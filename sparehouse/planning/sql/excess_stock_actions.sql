SELECT branch_id, part_id, excess_qty, on_order_qty, coalesce(moved, 0)::BIGINT AS transfer_qty,
       excess_qty - transfer_qty AS surplus_qty,
       coalesce(surplus_qty * unit_cost_usd, 0)::DECIMAL(28, 2) AS surplus_value_usd,
       CASE WHEN surplus_qty = 0 THEN 'transfer' WHEN on_order_qty > 0 THEN 'cancel open orders'
            WHEN is_non_moving THEN 'return or write off' ELSE 'sell down' END AS action,
       least(surplus_qty, on_order_qty) AS cancel_qty
FROM closing_stock
LEFT JOIN (
    SELECT donor_branch_id AS branch_id, part_id, sum(move_qty) AS moved FROM transfer_moves GROUP BY ALL
) USING (branch_id, part_id)
WHERE excess_qty > 0
