SELECT branch_id, coalesce(p.part_category, 'Unknown') AS part_category, month_of_key(order_date_key) AS month,
       sum(extended_price_usd)::DECIMAL(28, 2) AS revenue_usd,
       sum(shipped_value_usd)::DECIMAL(28, 2) AS shipped_revenue_usd,
       sum(qty_ordered * coalesce(p.unit_cost_usd, 0))::DECIMAL(28, 2) AS cost_usd,
       1 - cost_usd::DOUBLE / nullif(revenue_usd, 0) AS gross_margin
FROM fact_sales_lines LEFT JOIN clean_parts AS p USING (part_id) GROUP BY 1, 2, 3
