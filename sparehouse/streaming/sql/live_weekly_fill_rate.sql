SELECT survivor AS branch_id, date_trunc('week', demand_date)::DATE AS week_start, count(*) AS demand_lines,
       sum(qty_demanded)::BIGINT AS units_demanded, sum(coalesce(qty_lost_sale, 0))::BIGINT AS units_lost,
       count(*) FILTER (qty_filled_from_stock = qty_demanded) / count(*) AS line_fill_rate
FROM (
    SELECT DISTINCT ON (sales_order_id, so_line) * FROM typed_demand
    WHERE sales_order_id IS NOT NULL AND so_line IS NOT NULL ORDER BY row_no
) AS d JOIN branch_survivors ON source_id = d.branch_id
WHERE demand_date IS NOT NULL AND qty_demanded IS NOT NULL GROUP BY 1, 2
