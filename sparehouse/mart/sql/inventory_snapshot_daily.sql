-- Every item and day is written out, and the windows run over all of them.
WITH extent AS (
    SELECT min(date_of_key(txn_date_key)) AS first_day, max(date_of_key(txn_date_key)) AS last_day
    FROM fact_inventory_transactions
), days AS (
    SELECT list(calendar_date) AS all_days FROM dim_date
    WHERE date_key != -1 AND calendar_date BETWEEN (SELECT first_day FROM extent) AND (SELECT last_day FROM extent)
), grid AS (
    SELECT *, unnest((SELECT all_days FROM days)) AS movement_date
    FROM (SELECT DISTINCT branch_id, part_id FROM fact_inventory_transactions)
), totals AS (
    SELECT movement_date AS snapshot_date, branch_id, part_id, coalesce(demand_qty, 0) AS demand,
           coalesce(sum(on_hand_change) OVER item, 0)::BIGINT AS on_hand_qty,
           greatest(sum(on_order_change) OVER item, 0)::BIGINT AS on_order_qty,
           greatest(sum(in_transit_change) OVER item, 0)::BIGINT AS in_transit_qty,
           greatest(sum(backorder_change) OVER item, 0)::BIGINT AS backorder_qty,
           sum(demand) OVER (item ROWS 89 PRECEDING)::BIGINT AS demand_90d,
           sum(demand) OVER (item ROWS 364 PRECEDING) AS demand_365d
    FROM grid LEFT JOIN inventory_daily_movements USING (branch_id, part_id, movement_date)
    WINDOW item AS (PARTITION BY branch_id, part_id ORDER BY movement_date)
)
SELECT snapshot_date, s.branch_id, s.part_id, on_hand_qty, on_order_qty, in_transit_qty, backorder_qty,
       on_hand_qty + on_order_qty + in_transit_qty - backorder_qty AS position_qty,
       coalesce(on_hand_qty * unit_cost_usd, 0)::DECIMAL(28, 2) AS on_hand_value_usd, demand AS demand_qty, demand_90d,
       (round(on_hand_qty * 900 / nullif(demand_90d, 0))::BIGINT * 0.1)::DECIMAL(20, 1) AS days_of_supply,
       safety_stock_qty, reorder_point_qty, max_qty,
       CASE WHEN max_qty IS NOT NULL THEN greatest(on_hand_qty - max_qty, 0)
            WHEN demand_90d > 0 THEN greatest(on_hand_qty - 2 * demand_90d, 0) ELSE 0 END AS excess_qty,
       coalesce(excess_qty * unit_cost_usd, 0)::DECIMAL(28, 2) AS excess_value_usd, on_hand_qty <= 0 AS is_stockout,
       (position_qty <= reorder_point_qty) IS TRUE AS is_below_reorder_point, demand_365d = 0 AS is_non_moving
FROM totals AS s
LEFT JOIN clean_parts AS p ON p.part_id = s.part_id
LEFT JOIN clean_safety_stock_targets AS t
       ON t.branch_id = s.branch_id AND t.part_id = s.part_id AND effective_date <= snapshot_date
