WITH compared AS (
    SELECT *, read_number(raw.unit_price_usd) AS price, part_id IN (SELECT part_id FROM typed_parts) AS has_part,
           row_no = min(row_no) OVER (PARTITION BY sales_order_id, so_line)
               AND count(*) OVER (PARTITION BY sales_order_id, so_line) > 1 AS is_resent,
           (SELECT coalesce(o.raw.customer_name, '') AS spelling FROM typed_sales AS o
               WHERE o.customer_id = s.customer_id
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS usual_name
    FROM typed_sales AS s
)
SELECT rule_id, row_no, coalesce(line_key, '(missing)') AS record_key, related::VARCHAR AS related_key,
       coalesce(shown, '(missing)') AS failed_value
FROM compared AS r, LATERAL (VALUES
    ('E-SO-01', sales_order_id, line_key, line_key IS NOT NULL AND is_resent),
    ('E-SO-02', raw.branch_id, NULL, raw.branch_id IS NULL),
    ('E-SO-03', raw.part_id, NULL, has_part IS NOT TRUE),
    ('E-SO-04', raw.part_number, NULL, is_part_number(raw.part_number) IS NOT TRUE),
    ('E-SO-05', raw.qty_ordered, NULL, raw.qty_ordered IS NULL),
    ('E-SO-06', raw.qty_ordered, NULL, qty_ordered <= 0),
    ('E-SO-07', raw.order_timestamp, NULL, leading_iso_date(raw.order_timestamp) IS NULL),
    ('E-SO-08', raw.order_timestamp, NULL,
     leading_iso_date(raw.order_timestamp) IS NOT NULL AND order_timestamp > loaded_at),
    ('E-SO-09', raw.unit_price_usd, NULL, raw.unit_price_usd IS NULL OR price <= 0),
    ('E-SO-10', raw.extended_price_usd, NULL, abs(read_number(raw.extended_price_usd) - qty_ordered * price) > 0.01),
    ('E-SO-11', raw.customer_name, NULL, coalesce(raw.customer_name, '') != usual_name)
) AS checks (rule_id, shown, related, fails)
WHERE fails
