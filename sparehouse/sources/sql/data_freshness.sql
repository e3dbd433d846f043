WITH files AS (
    SELECT feed, dataset, file_path, retrieved_at, status FROM feed_files
    UNION ALL SELECT feed, l.dataset, file_path, retrieved_at, status FROM load_raw_files
        JOIN landed_files AS l USING (file_path)
    UNION ALL SELECT 'table', 'branch_master', '', loaded_at, 'ok' FROM branch_master
    UNION ALL SELECT 'table', 'product_hierarchy', '', loaded_at, 'ok' FROM product_hierarchy
    UNION ALL SELECT 'table', 'supplier_master', '', loaded_at, 'ok' FROM supplier_master
    UNION ALL SELECT 'table', 'part_master', '', loaded_at, 'ok' FROM part_master
    UNION ALL SELECT 'table', 'equipment_master', '', loaded_at, 'ok' FROM equipment_master
    UNION ALL SELECT 'table', 'sales_orders', '', loaded_at, 'ok' FROM sales_orders
    UNION ALL SELECT 'table', 'demand_transactions', '', loaded_at, 'ok' FROM demand_transactions
    UNION ALL SELECT 'table', 'purchase_orders', '', loaded_at, 'ok' FROM purchase_orders
    UNION ALL SELECT 'table', 'goods_receipts', '', loaded_at, 'ok' FROM goods_receipts
    UNION ALL SELECT 'table', 'inventory_transactions', '', loaded_at, 'ok' FROM inventory_transactions
    UNION ALL SELECT 'table', 'planner_sheets', '', loaded_at, 'ok' FROM planner_sheets
)
SELECT feed, dataset, last(status ORDER BY retrieved_at, file_path) AS latest_status,
       max(retrieved_at) FILTER (status != 'failed') AS last_success,
       date_diff('hour', date_trunc('hour', last_success), TIMESTAMP '2026-10-01 12:00:00') AS hours_since_load,
       CASE WHEN feed = 'alert' THEN 1 WHEN feed IN ('indicator', 'fuel', 'storm') THEN 720
            WHEN feed = 'table' AND dataset = 'planner_sheets' THEN 168 ELSE 24 END AS expected_hours,
       last_success IS NULL OR hours_since_load >= 2 * expected_hours AS is_overdue
FROM files GROUP BY feed, dataset
