SELECT *, branch_id IS NULL OR part_id IS NULL OR demand_date IS NULL OR qty_demanded IS NULL AS is_held
FROM (
    SELECT d.* REPLACE (
        coalesce(d.branch_id, s.branch_id) AS branch_id, coalesce(d.part_id, s.part_id) AS part_id,
        coalesce(demand_date, order_timestamp::DATE) AS demand_date,
        coalesce(qty_demanded, qty_ordered, qty_filled_from_stock + qty_backordered + qty_lost_sale) AS qty_demanded)
    FROM demand_records AS d
    LEFT JOIN clean_sales_lines AS s ON s.sales_order_id = d.sales_order_id AND s.so_line = d.so_line
)
