SELECT sales_order_id, so_line, fill_status,
       ['Filled', 'Lost Sale', 'Backorder Filled', 'Backorder Open', 'Partial - Balance Lost'][outcome]
           AS derived_fill_status,
       line_status,
       ['Invoiced', 'Cancelled', 'Invoiced', 'Backordered', 'Invoiced - Balance Cancelled'][outcome]
           AS derived_line_status,
       CASE WHEN outcome IN (1, 3) THEN coalesce(last_fill_date, order_timestamp::DATE)
            WHEN outcome = 5 THEN order_timestamp::DATE END AS derived_invoice_date
FROM (
    SELECT *, CASE WHEN qty_filled_from_stock = qty_demanded THEN 1 WHEN qty_lost_sale = qty_demanded THEN 2
                   WHEN qty_backordered > 0 AND qty_backordered = qty_backorder_filled THEN 3
                   WHEN qty_backordered > qty_backorder_filled THEN 4 ELSE 5 END AS outcome
    FROM clean_demand_lines
) JOIN clean_sales_lines USING (sales_order_id, so_line)
WHERE fill_status IS DISTINCT FROM derived_fill_status OR line_status IS DISTINCT FROM derived_line_status
