SELECT d.* REPLACE (b.survivor AS branch_id, p.part_id AS part_id)
FROM (SELECT DISTINCT ON (demand_id) * FROM typed_demand WHERE demand_id IS NOT NULL ORDER BY row_no) AS d
LEFT JOIN branch_survivors AS b ON b.source_id = d.branch_id
LEFT JOIN part_crosswalk AS p ON p.source_part_id = d.part_id
QUALIFY sales_order_id IS NULL OR so_line IS NULL
    OR demand_id = min(demand_id) OVER (PARTITION BY sales_order_id, so_line)
