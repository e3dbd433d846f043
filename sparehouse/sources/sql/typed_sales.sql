SELECT row_no, loaded_at, raw, read_id(raw.sales_order_id) AS sales_order_id, read_int(raw.so_line) AS so_line,
       read_id(raw.sales_order_id) || '-' || read_int(raw.so_line) AS line_key,
       read_timestamp(raw.order_timestamp) AS order_timestamp, read_id(raw.branch_id) AS branch_id,
       read_id(raw.customer_id) AS customer_id, trimmed(raw.customer_name) AS customer_name,
       read_id(raw.part_id) AS part_id, canonical_part_number(raw.part_number) AS canonical_number,
       read_int(raw.qty_ordered) AS qty_ordered, read_money(raw.unit_price_usd) AS unit_price_usd,
       read_money(raw.extended_price_usd) AS extended_price_usd
FROM (SELECT row_no, loaded_at, nullif(COLUMNS(* EXCLUDE (row_no, loaded_at)), '') FROM sales_orders) AS raw
