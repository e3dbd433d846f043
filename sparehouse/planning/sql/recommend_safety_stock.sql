WITH weekly AS (
    SELECT branch_id, part_id, date_trunc('week', demand_date) AS week, sum(qty_demanded)::BIGINT AS qty
    FROM clean_demand_lines WHERE demand_date >= '2025-10-01' GROUP BY ALL
), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT week) FROM weekly)) AS week
    FROM (SELECT DISTINCT branch_id, part_id FROM weekly)
), moments AS (
    SELECT branch_id, part_id, sum(qty)::BIGINT AS total, avg(coalesce(qty, 0)) AS mean_weekly,
           stddev_pop(coalesce(qty, 0)) AS sd_weekly
    FROM grid LEFT JOIN weekly USING (branch_id, part_id, week) GROUP BY ALL HAVING count(qty) >= 3
), chosen AS (
    SELECT m.*, (total * unit_cost_usd)::DECIMAL(28, 2) AS annual_value_usd,
           greatest(lead_time_days, 1) / 7 AS lead_weeks, review_cycle_days / 7 AS review_weeks,
           CASE service_level_target WHEN 0.97 THEN 1.88 WHEN 0.95 THEN 1.65 WHEN 0.93 THEN 1.48 WHEN 0.90 THEN 1.28
                WHEN 0.88 THEN 1.17 WHEN 0.85 THEN 1.04 ELSE 1.5 END AS z
    FROM moments AS m JOIN policy_defaults USING (part_id) JOIN clean_parts USING (part_id)
    JOIN clean_suppliers ON supplier_id = primary_supplier_id
    WHERE unit_cost_usd IS NOT NULL AND lead_time_days IS NOT NULL
    ORDER BY annual_value_usd DESC, branch_id, part_id LIMIT 1500
)
SELECT branch_id, part_id, annual_value_usd, mean_weekly, sd_weekly,
       ceil(round(greatest(z * sd_weekly * sqrt(lead_weeks + review_weeks), 1), 9))::BIGINT AS safety_stock_qty,
       ceil(round(mean_weekly * lead_weeks + safety_stock_qty, 9))::BIGINT AS reorder_point_qty,
       ceil(round(reorder_point_qty + greatest(2 * mean_weekly * review_weeks, 1), 9))::BIGINT AS max_qty
FROM chosen
