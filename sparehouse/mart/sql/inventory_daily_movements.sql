WITH postings AS (
    SELECT * FROM fact_inventory_transactions WHERE txn_date_key != -1
), contributions (branch_id, part_id, day_key, balance, qty) AS (
    SELECT branch_id, part_id, txn_date_key, 'hand', qty FROM postings
    UNION ALL SELECT branch_id, part_id, po_date_key, 'order', qty_ordered FROM fact_purchase_lines
    UNION ALL SELECT branch_id, part_id, receipt_date_key, 'order', -qty_received FROM fact_receipt_lines
    UNION ALL SELECT branch_id, part_id, txn_date_key, 'transit', -qty FROM postings WHERE txn_type = 'Transfer In'
    UNION ALL SELECT arrived.branch_id, part_id, sent.txn_date_key, 'transit', arrived.qty
              FROM postings AS arrived JOIN postings AS sent USING (reference_id, part_id)
              WHERE arrived.txn_type = 'Transfer In' AND sent.txn_type = 'Transfer Out'
    UNION ALL SELECT branch_id, part_id, order_date_key, 'owed', qty_backordered FROM fact_sales_lines
    UNION ALL SELECT branch_id, part_id, txn_date_key, 'owed', qty FROM postings
        WHERE txn_type = 'Goods Issue - Backorder'
    UNION ALL SELECT branch_id, part_id, order_date_key, 'demand', qty_ordered FROM fact_sales_lines
)
SELECT branch_id, part_id, date_of_key(day_key) AS movement_date,
       sum(if(balance = 'hand', qty, 0))::BIGINT AS on_hand_change,
       sum(if(balance = 'order', qty, 0))::BIGINT AS on_order_change,
       sum(if(balance = 'transit', qty, 0))::BIGINT AS in_transit_change,
       sum(if(balance = 'owed', qty, 0))::BIGINT AS backorder_change,
       sum(if(balance = 'demand', qty, 0))::BIGINT AS demand_qty
FROM contributions WHERE 'UNKNOWN' NOT IN (branch_id, part_id) AND day_key != -1 GROUP BY ALL
