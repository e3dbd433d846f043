SELECT row_no, raw, read_id(raw.demand_id) AS demand_id, read_id(raw.sales_order_id) AS sales_order_id,
       read_int(raw.so_line) AS so_line, read_id(raw.branch_id) AS branch_id, read_id(raw.part_id) AS part_id,
       CASE WHEN year(read_iso_date(raw.demand_date)) >= 2000 THEN read_iso_date(raw.demand_date) END AS demand_date,
       read_int(raw.qty_demanded) AS qty_demanded, read_int(raw.qty_filled_from_stock) AS qty_filled_from_stock,
       read_int(raw.qty_backordered) AS qty_backordered, read_int(raw.qty_backorder_filled) AS qty_backorder_filled,
       read_iso_date(raw.last_fill_date) AS last_fill_date, read_int(raw.qty_lost_sale) AS qty_lost_sale
FROM (SELECT row_no, nullif(COLUMNS(* EXCLUDE (row_no, loaded_at)), '') FROM demand_transactions) AS raw
