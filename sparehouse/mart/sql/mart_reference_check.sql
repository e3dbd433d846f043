WITH listed (fact_table, column_name, cell_values) AS (
    SELECT 'fact_sales_lines', unnest(['order_date_key', 'requested_date_key', 'invoice_date_key', 'branch_id',
        'part_id']),
           unnest([list(order_date_key::VARCHAR), list(requested_date_key::VARCHAR), list(invoice_date_key::VARCHAR),
                   list(branch_id), list(part_id)])
    FROM fact_sales_lines
    UNION ALL
    SELECT 'fact_purchase_lines',
           unnest(['po_date_key', 'promised_date_key', 'last_receipt_date_key', 'branch_id', 'part_id', 'supplier_id']),
           unnest([list(po_date_key::VARCHAR), list(promised_date_key::VARCHAR), list(last_receipt_date_key::VARCHAR),
                   list(branch_id), list(part_id), list(supplier_id)])
    FROM fact_purchase_lines
    UNION ALL
    SELECT 'fact_receipt_lines', unnest(['receipt_date_key', 'branch_id', 'part_id', 'supplier_id']),
           unnest([list(receipt_date_key::VARCHAR), list(branch_id), list(part_id), list(supplier_id)])
    FROM fact_receipt_lines
    UNION ALL
    SELECT 'fact_inventory_transactions', unnest(['txn_date_key', 'branch_id', 'part_id']),
           unnest([list(txn_date_key::VARCHAR), list(branch_id), list(part_id)])
    FROM fact_inventory_transactions
), judged AS (
    SELECT *, value NOT IN ('-1', 'UNKNOWN') AND NOT CASE column_name
        WHEN 'branch_id' THEN value IN (SELECT branch_id FROM clean_branches)
        WHEN 'part_id' THEN value IN (SELECT part_id FROM clean_parts)
        WHEN 'supplier_id' THEN value IN (SELECT supplier_id FROM dim_supplier_history)
        ELSE value IN (SELECT date_key::VARCHAR FROM dim_date) END AS is_broken
    FROM (SELECT fact_table, column_name, unnest(coalesce(cell_values, [NULL])) AS value FROM listed)
)
SELECT fact_table, column_name, count(value) AS fact_rows, count(*) FILTER (value IN ('-1', 'UNKNOWN')) AS unknown_rows,
       count(*) FILTER (is_broken) AS broken_rows, count(DISTINCT value) FILTER (is_broken) AS broken_values,
       min(value) FILTER (is_broken) AS lowest_broken_value
FROM judged GROUP BY ALL
