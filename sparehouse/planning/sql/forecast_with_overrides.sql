WITH averaged AS (
    SELECT forecast_month, branch_id, part_id, sum(qty_demanded) / 12 AS statistical_qty
    FROM (SELECT unnest(generate_series(DATE '2025-10-01', DATE '2026-10-01', INTERVAL 1 MONTH))::DATE
        AS forecast_month)
    JOIN clean_demand_lines ON demand_date >= forecast_month - INTERVAL 12 MONTH AND demand_date < forecast_month
    GROUP BY ALL
), overridden AS (
    SELECT f.*, (
        SELECT adjustment_pct FROM clean_forecast_overrides AS o
        WHERE approval_status = 'Approved' AND o.branch_id = f.branch_id
          AND date_trunc('month', o.forecast_month) = f.forecast_month
          AND scope_value = CASE scope_level WHEN 'Part Category' THEN part_category
                                             WHEN 'Product Category' THEN product_category_name
                                             WHEN 'Product Family' THEN product_family_name END
        ORDER BY override_id DESC NULLS LAST, source_cell LIMIT 1) AS override_pct
    FROM averaged AS f JOIN dim_part USING (part_id)
)
SELECT *, coalesce(statistical_qty * (1 + override_pct::DOUBLE / 100), statistical_qty) AS final_qty FROM overridden
