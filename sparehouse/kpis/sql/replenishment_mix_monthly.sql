WITH ordered AS (
    SELECT branch_id, month_of_key(po_date_key) AS month, count(*) AS lines, count(DISTINCT po_number) AS orders,
           avg((order_type = 'Emergency')::INT) AS emergency_rate
    FROM fact_purchase_lines WHERE po_date_key != -1 GROUP BY ALL
), moved AS (
    SELECT branch_id, month_of_key(txn_date_key) AS month, count(DISTINCT reference_id) AS arrivals
    FROM fact_inventory_transactions WHERE txn_type = 'Transfer In' AND txn_date_key != -1 GROUP BY ALL
)
SELECT branch_id, month, coalesce(lines, 0) AS po_lines, coalesce(orders, 0) AS purchase_orders, emergency_rate,
       coalesce(arrivals, 0) AS transfers, transfers / nullif(transfers + purchase_orders, 0) AS transfer_share
FROM ordered FULL JOIN moved USING (branch_id, month)
