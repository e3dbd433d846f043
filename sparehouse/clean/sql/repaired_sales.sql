WITH resolved AS (
    SELECT s.* REPLACE (b.survivor AS branch_id, coalesce(p.part_id, numbered_part) AS part_id)
    FROM typed_sales AS s
    LEFT JOIN branch_survivors AS b ON b.source_id = s.branch_id
    LEFT JOIN part_crosswalk AS p ON p.source_part_id = s.part_id
    LEFT JOIN surviving_numbers AS n ON n.canonical_number = s.canonical_number
), filled AS (
    SELECT s.* REPLACE (
        if(order_timestamp <= loaded_at, order_timestamp, demand_date::TIMESTAMP) AS order_timestamp,
        coalesce(s.branch_id, (SELECT min(branch_id) FROM resolved AS o WHERE o.sales_order_id = s.sales_order_id),
                 d.branch_id) AS branch_id,
        coalesce(s.part_id, d.part_id) AS part_id,
        if(qty_ordered > 0, qty_ordered, coalesce(qty_demanded, -nullif(qty_ordered, 0))) AS qty_ordered)
    FROM (SELECT DISTINCT ON (sales_order_id, so_line) * FROM resolved WHERE line_key IS NOT NULL ORDER BY row_no) AS s
    LEFT JOIN demand_records AS d ON d.sales_order_id = s.sales_order_id AND d.so_line = s.so_line
), priced AS (
    SELECT *, coalesce(nullif(unit_price_usd, 0), (
        SELECT max(unit_price_usd) FROM resolved AS o
        WHERE o.unit_price_usd > 0 AND o.part_id = s.part_id AND year(o.order_timestamp) = year(s.order_timestamp)))
            AS price
    FROM filled AS s
)
SELECT sales_order_id, so_line, order_timestamp, branch_id, customer_id,
       (SELECT o.customer_name FROM resolved AS o WHERE o.customer_id = s.customer_id AND o.customer_name IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS customer_name,
       raw.order_channel, upper(trimmed(raw.equipment_serial)) AS equipment_serial, part_id, qty_ordered,
       price AS unit_price_usd, (qty_ordered * price)::DECIMAL(28, 2) AS extended_price_usd,
       read_iso_date(raw.requested_date) AS requested_date, read_int(raw.qty_shipped) AS qty_shipped, raw.line_status,
       read_iso_date(raw.invoice_date) AS invoice_date,
       order_timestamp IS NULL OR branch_id IS NULL OR part_id IS NULL OR qty_ordered IS NULL AS is_held
FROM priced AS s
