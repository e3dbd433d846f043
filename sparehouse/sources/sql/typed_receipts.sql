SELECT *, gr_number || '-' || gr_line AS line_key, min(gr_number) OVER delivery AS first_number,
       coalesce(min(gr_number) OVER delivery < gr_number, false) AS is_doubled
FROM (
    SELECT row_no, raw, read_id(raw.gr_number) AS gr_number, read_int(raw.gr_line) AS gr_line,
           read_iso_date(raw.receipt_date) AS receipt_date, read_id(raw.po_number) AS po_number,
           read_int(raw.po_line) AS po_line, read_id(raw.branch_id) AS branch_id,
           read_id(raw.supplier_id) AS supplier_id, read_id(raw.part_id) AS part_id,
           read_int(raw.qty_received) AS qty_received, read_int(raw.qty_accepted) AS qty_accepted,
           read_int(raw.qty_rejected) AS qty_rejected, read_money(raw.unit_cost_usd) AS unit_cost_usd
    FROM (SELECT row_no, nullif(COLUMNS(* EXCLUDE (row_no, loaded_at)), '') FROM goods_receipts) AS raw
)
WINDOW delivery AS (PARTITION BY po_number, po_line, part_id, qty_received, qty_accepted, unit_cost_usd, receipt_date)
