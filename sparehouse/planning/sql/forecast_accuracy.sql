WITH actuals AS (
    SELECT date_trunc('month', demand_date)::DATE AS forecast_month, branch_id, part_id, sum(qty_demanded) AS demanded
    FROM clean_demand_lines GROUP BY ALL
), cells AS (
    SELECT forecast_month AS month, branch_id, part_id, override_pct, coalesce(demanded, 0) AS actual,
           coalesce(statistical_qty, 0) AS unaided, coalesce(final_qty, 0) AS adjusted
    FROM forecast_with_overrides FULL JOIN actuals USING (forecast_month, branch_id, part_id)
    WHERE forecast_month BETWEEN '2025-10-01' AND '2026-09-01'
), measured AS (
    SELECT month, branch_id, part_category, sum(actual)::BIGINT AS actual_qty, sum(adjusted) AS forecast_qty,
           sum(abs(actual - adjusted)) / nullif(actual_qty, 0) AS wmape,
           sum(abs(actual - unaided)) / nullif(actual_qty, 0) AS statistical_wmape,
           (forecast_qty - actual_qty) / nullif(actual_qty, 0) AS bias,
           statistical_wmape - wmape AS override_value_added,
           count(override_pct) AS overridden_cells
    FROM cells JOIN dim_part USING (part_id) GROUP BY 1, 2, 3
)
SELECT * REPLACE (if(abs(bias) <= 1e-9, 0, bias) AS bias,
                  if(abs(override_value_added) <= 1e-9, 0, override_value_added) AS override_value_added)
FROM measured
