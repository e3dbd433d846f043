SELECT d.branch_id, count(*) AS open_lines, count(DISTINCT customer_id) AS waiting_customers,
       sum(owed)::BIGINT AS open_qty, coalesce(sum(owed * unit_price_usd), 0)::DECIMAL(28, 2) AS open_value_usd,
       avg(waited) AS avg_age_days, max(waited)::INT AS oldest_days,
       CASE WHEN avg_age_days <= 3 THEN 'Green' WHEN avg_age_days <= 7 THEN 'Amber' ELSE 'Red' END AS status
FROM (
    SELECT *, qty_backordered - if(last_fill_date > '2026-09-30', 0, coalesce(qty_backorder_filled, 0)) AS owed,
           DATE '2026-09-30' - demand_date AS waited
    FROM clean_demand_lines
) AS d
LEFT JOIN clean_sales_lines USING (sales_order_id, so_line)
WHERE owed > 0 AND waited >= 0 GROUP BY d.branch_id
