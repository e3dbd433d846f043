WITH stock AS (
    SELECT s.*, part_category FROM inventory_snapshot_daily AS s JOIN dim_part USING (part_id)
), month_ends AS (
    SELECT branch_id, part_category, sum(on_hand_value_usd)::DOUBLE / count(DISTINCT snapshot_date) AS average_value
    FROM stock WHERE snapshot_date BETWEEN '2025-10-01' AND '2026-09-30' AND day(snapshot_date + 1) = 1 GROUP BY ALL
), sold AS (
    SELECT branch_id, part_category, sum(cogs_value_usd) AS cogs
    FROM fact_inventory_transactions JOIN dim_part USING (part_id)
    WHERE txn_date_key BETWEEN 20251001 AND 20260930 GROUP BY ALL
)
SELECT branch_id, part_category, count(*) AS stocked_parts, avg(is_stockout::INT) AS stockout_rate,
       sum(on_hand_value_usd)::DECIMAL(28, 2) AS inventory_value_usd,
       sum(if(max_qty IS NULL, 0, excess_value_usd))::DECIMAL(28, 2) AS excess_value_usd,
       sum(if(is_non_moving, on_hand_value_usd, 0))::DOUBLE / nullif(inventory_value_usd, 0) AS non_moving_share,
       coalesce(max(cogs), 0)::DECIMAL(28, 2) AS cogs_usd,
       cogs_usd::DOUBLE / nullif(inventory_value_usd, 0) AS turns_ending,
       cogs_usd::DOUBLE / nullif(max(average_value), 0) AS turns_average
FROM stock LEFT JOIN month_ends USING (branch_id, part_category) LEFT JOIN sold USING (branch_id, part_category)
WHERE snapshot_date = '2026-09-30' GROUP BY branch_id, part_category
