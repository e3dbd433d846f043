-- Every KPI per branch, and with a null branch for the whole business.
WITH sales AS (
    SELECT branch_id, avg(is_filled_from_stock::INT) AS "SVC-01",
           (count(DISTINCT sales_order_id) - count(DISTINCT sales_order_id) FILTER (NOT is_filled_from_stock))
               / nullif(count(DISTINCT sales_order_id), 0) AS "SVC-02",
           sum(qty_filled_from_stock) / nullif(sum(qty_ordered), 0) AS "SVC-03",
           sum(lost_sale_value_usd)::DOUBLE AS "SVC-04", avg(backorder_days) AS "SVC-05",
           sum(extended_price_usd)::DOUBLE AS "FIN-01",
           1 - sum(qty_ordered * coalesce(p.unit_cost_usd, 0))::DOUBLE / nullif("FIN-01", 0) AS "FIN-02"
    FROM fact_sales_lines JOIN clean_parts AS p USING (part_id)
    WHERE order_date_key BETWEEN 20251001 AND 20260930 GROUP BY ROLLUP (branch_id)
), closing AS (
    SELECT branch_id, avg(is_stockout::INT) AS "SVC-06", sum(on_hand_value_usd)::DOUBLE AS "INV-01",
           sum(if(max_qty IS NULL, 0, excess_value_usd))::DOUBLE AS "INV-04",
           sum(if(is_non_moving, on_hand_value_usd, 0))::DOUBLE / nullif("INV-01", 0) AS "INV-05"
    FROM inventory_snapshot_daily WHERE snapshot_date = '2026-09-30' GROUP BY ROLLUP (branch_id)
), month_ends AS (
    SELECT branch_id, sum(on_hand_value_usd)::DOUBLE / count(DISTINCT snapshot_date) AS average_value
    FROM inventory_snapshot_daily
    WHERE snapshot_date BETWEEN '2025-10-01' AND '2026-09-30' AND day(snapshot_date + 1) = 1 GROUP BY ROLLUP (branch_id)
), postings AS (
    SELECT branch_id, sum(cogs_value_usd)::DOUBLE AS cogs,
           count(DISTINCT reference_id) FILTER (txn_type = 'Transfer In') AS transfers
    FROM fact_inventory_transactions WHERE txn_date_key BETWEEN 20251001 AND 20260930 GROUP BY ROLLUP (branch_id)
), bought AS (
    SELECT branch_id, avg(is_on_time::INT) AS "SUP-01", avg(actual_lead_time_days) AS "SUP-02",
           stddev_samp(actual_lead_time_days) AS "SUP-03", avg((order_type = 'Emergency')::INT) AS "SUP-06",
           count(DISTINCT po_number) AS orders
    FROM fact_purchase_lines WHERE po_date_key BETWEEN 20251001 AND 20260930 GROUP BY ROLLUP (branch_id)
), received AS (
    SELECT branch_id, sum(qty_rejected) / nullif(sum(qty_received), 0) AS "SUP-04"
    FROM fact_receipt_lines GROUP BY ROLLUP (branch_id)
), merged AS (
    SELECT branch_id, max(COLUMNS(* EXCLUDE (branch_id)))
    FROM (
        SELECT * FROM sales UNION ALL BY NAME SELECT * FROM closing UNION ALL BY NAME SELECT * FROM month_ends
        UNION ALL BY NAME SELECT * FROM postings UNION ALL BY NAME SELECT * FROM bought
        UNION ALL BY NAME SELECT * FROM received
    )
    GROUP BY branch_id
)
SELECT *
FROM (
    SELECT * EXCLUDE (average_value, cogs, transfers, orders),
           coalesce(cogs, 0) / nullif("INV-01", 0) AS "INV-02",
           CASE WHEN "INV-01" IS NOT NULL THEN coalesce(cogs, 0) / nullif(average_value, 0) END AS "INV-02b",
           coalesce(transfers, 0) / nullif(coalesce(transfers, 0) + coalesce(orders, 0), 0) AS "NET-01"
    FROM merged
) UNPIVOT INCLUDE NULLS (value FOR kpi_id IN (COLUMNS(* EXCLUDE (branch_id))))
