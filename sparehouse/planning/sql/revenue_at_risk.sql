WITH sold AS (
    SELECT * FROM fact_sales_lines JOIN dim_part USING (part_id) WHERE order_date_key BETWEEN 20251001 AND 20260930
), prices AS (
    SELECT part_id, sum(extended_price_usd)::DOUBLE / nullif(sum(qty_ordered), 0) AS avg_price_usd FROM sold
    GROUP BY ALL
), rates AS (
    SELECT criticality, sum(qty_lost_sale) / nullif(sum(qty_lost_sale + qty_backordered), 0) AS lost_sale_rate
    FROM sold GROUP BY ALL
)
SELECT branch_id, part_id, criticality, greatest(lead_demand_qty - greatest(supply_qty, 0), 0) AS unmet_qty,
       avg_price_usd, lost_sale_rate, coalesce(unmet_qty * avg_price_usd * lost_sale_rate, 0) AS revenue_at_risk_usd
FROM stock_at_risk JOIN dim_part USING (part_id) LEFT JOIN prices USING (part_id) LEFT JOIN rates USING (criticality)
