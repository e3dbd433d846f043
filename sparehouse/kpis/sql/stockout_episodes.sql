WITH spells AS (
    SELECT branch_id, part_id, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date,
           count(*)::INT AS days_out,
           max(snapshot_date) = (SELECT max(snapshot_date) FROM inventory_snapshot_daily) AS is_ongoing
    FROM (
        SELECT *, snapshot_date - row_number() OVER (PARTITION BY branch_id, part_id ORDER BY snapshot_date)::INT AS run
        FROM inventory_snapshot_daily WHERE is_stockout
    )
    GROUP BY branch_id, part_id, run
)
SELECT * FROM spells AS e, LATERAL (
    SELECT coalesce(sum(qty_lost_sale), 0)::BIGINT AS lost_qty,
           coalesce(sum(qty_backordered), 0)::BIGINT AS backordered_qty,
           coalesce(sum(lost_sale_value_usd), 0)::DECIMAL(28, 2) AS lost_sales_usd,
           count(DISTINCT nullif(customer_id, 'UNKNOWN')) FILTER (qty_lost_sale > 0 OR qty_backordered > 0)
               AS customers_affected
    FROM fact_sales_lines AS s
    WHERE s.branch_id = e.branch_id AND s.part_id = e.part_id
      AND date_of_key(order_date_key) BETWEEN start_date AND end_date
), LATERAL (
    SELECT count(*) AS open_po_lines, count(*) FILTER (date_of_key(promised_date_key) < start_date) AS overdue_po_lines
    FROM fact_purchase_lines AS p
    WHERE p.branch_id = e.branch_id AND p.part_id = e.part_id AND date_of_key(po_date_key) < start_date
      AND (line_status != 'Closed' OR date_of_key(last_receipt_date_key) > start_date)
)
