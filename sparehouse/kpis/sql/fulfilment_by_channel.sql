SELECT coalesce(s.order_channel, 'Unknown') AS order_channel, month_of_key(order_date_key) AS month,
       count(*) AS order_lines, avg(is_filled_from_stock::INT) AS line_fill_rate,
       count(*) FILTER (s.line_status = 'Cancelled') AS cancelled_lines,
       count(*) FILTER (d.fill_status = 'Backorder Open') AS open_backorder_lines,
       count(*) FILTER (d.so_line IS NULL) AS lines_without_demand, sum(f.qty_backordered)::BIGINT AS backordered_qty,
       coalesce(sum(d.qty_backorder_filled), 0)::BIGINT AS backorder_filled_qty,
       backorder_filled_qty / nullif(backordered_qty, 0) AS backorder_fill_rate,
       count(*) FILTER (f.qty_backordered > 0 AND d.last_fill_date > s.requested_date) AS late_backorder_lines
FROM fact_sales_lines AS f
JOIN clean_sales_lines AS s USING (sales_order_id, so_line)
LEFT JOIN clean_demand_lines AS d USING (sales_order_id, so_line)
GROUP BY 1, 2
