WITH levels AS (
    SELECT snapshot_date AS month_end, branch_id, part_category, count(*) AS stocked_parts,
           avg(is_stockout::INT) AS stockout_rate, sum(on_hand_value_usd)::DECIMAL(28, 2) AS inventory_value_usd,
           count(*) FILTER (excess_qty > 0) AS excess_parts,
           sum(if(max_qty IS NULL, 0, excess_value_usd))::DECIMAL(28, 2) AS excess_value_usd,
           sum(if(is_non_moving, on_hand_value_usd, 0))::DOUBLE / nullif(inventory_value_usd, 0) AS non_moving_share
    FROM inventory_snapshot_daily JOIN dim_part USING (part_id)
    WHERE day(snapshot_date + 1) = 1 GROUP BY snapshot_date, branch_id, part_category
), sold AS (
    SELECT branch_id, part_category, date_of_key(txn_date_key) AS day, sum(cogs_value_usd) AS cogs
    FROM fact_inventory_transactions JOIN dim_part USING (part_id) GROUP BY ALL
)
SELECT l.*, months_covered, cogs_usd, cogs_usd::DOUBLE / nullif(mean_value, 0) AS turns_average
FROM levels AS l, LATERAL (
    SELECT count(*)::INT AS months_covered, avg(e.inventory_value_usd) AS mean_value FROM levels AS e
    WHERE (e.branch_id, e.part_category) = (l.branch_id, l.part_category)
      AND date_diff('month', e.month_end, l.month_end) BETWEEN 0 AND 11
), LATERAL (
    SELECT coalesce(sum(cogs), 0)::DECIMAL(28, 2) AS cogs_usd FROM sold AS s
    WHERE (s.branch_id, s.part_category) = (l.branch_id, l.part_category)
      AND date_diff('month', s.day, l.month_end) BETWEEN 0 AND 11
)
