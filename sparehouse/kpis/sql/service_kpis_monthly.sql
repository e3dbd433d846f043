SELECT branch_id, month_of_key(order_date_key) AS month, count(*) AS order_lines,
       avg(is_filled_from_stock::INT) AS line_fill_rate,
       1 - count(DISTINCT sales_order_id) FILTER (NOT is_filled_from_stock) / count(DISTINCT sales_order_id)
           AS order_fill_rate,
       sum(qty_filled_from_stock) / nullif(sum(qty_ordered), 0) AS unit_fill_rate,
       sum(lost_sale_value_usd)::DECIMAL(28, 2) AS lost_sales_usd, avg(backorder_days) AS backorder_age_days
FROM fact_sales_lines GROUP BY ALL
