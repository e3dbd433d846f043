WITH records (source) AS (
    SELECT 'M-BR' FROM branch_master
    UNION ALL SELECT MAP {'family': 'M-PF', 'category': 'M-PC', 'product': 'M-PR'}[record_type] FROM product_hierarchy
    UNION ALL SELECT 'M-SU' FROM supplier_crosswalk
    UNION ALL SELECT 'M-EQ' FROM equipment_master
    UNION ALL SELECT 'M-PT' FROM part_master
    UNION ALL SELECT 'E-SO' FROM sales_orders
    UNION ALL SELECT 'E-DM' FROM demand_transactions
    UNION ALL SELECT 'E-PO' FROM purchase_orders
    UNION ALL SELECT 'E-GR' FROM goods_receipts
    UNION ALL SELECT 'E-IT' FROM inventory_transactions
    UNION ALL SELECT MAP {'safety_stock_final': 'B-SS', 'inventory_policy': 'B-IP', 'supplier_exceptions': 'B-SX',
                          'critical_parts': 'B-CP'}[workbook] FROM planner_sheets
    UNION ALL SELECT 'S-FO' FROM override_entries
    UNION ALL SELECT 'X-EI' FROM feed_items WHERE feed = 'indicator'
    UNION ALL SELECT 'X-WA' FROM latest_alerts
    UNION ALL SELECT 'X-SE' FROM clean_storm_events
), counted AS (
    SELECT rule_id, source, (SELECT count(*) FROM records WHERE records.source = r.source) AS records_evaluated,
           (SELECT count(*) FROM all_issues AS i WHERE i.rule_id = r.rule_id) AS records_failed
    FROM rule_list AS r
)
SELECT *, (round(10000 * (records_evaluated - records_failed) / nullif(records_evaluated, 0)) / 10000)::DECIMAL(8, 4)
              AS pass_rate, 'ok' AS status
FROM counted
