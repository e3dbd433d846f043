WITH lines AS (
    SELECT *, coalesce(unit_price_usd, 0) AS price, coalesce(
        (SELECT max(unit_cost_usd) FROM clean_inventory_transactions
         WHERE txn_type LIKE 'Goods Issue%' AND reference_type = 'SO'
             AND reference_id = s.sales_order_id || '-' || s.so_line),
        (SELECT unit_cost_usd FROM clean_parts AS p WHERE p.part_id = s.part_id)) AS cost,
        (SELECT min(equipment_id) FROM clean_equipment WHERE serial_number = equipment_serial) AS machine
    FROM clean_sales_lines AS s
)
SELECT sales_order_id, so_line, date_key(order_timestamp) AS order_date_key,
       date_key(requested_date) AS requested_date_key, date_key(invoice_date) AS invoice_date_key,
       s.branch_id, coalesce(customer_id, 'UNKNOWN') AS customer_id, s.part_id,
       coalesce(machine, 'UNKNOWN') AS equipment_id,
       qty_ordered, coalesce(d.qty_filled_from_stock, 0) AS qty_filled_from_stock,
       coalesce(d.qty_backordered, 0) AS qty_backordered, coalesce(d.qty_lost_sale, 0) AS qty_lost_sale,
       coalesce(s.qty_shipped, 0) AS qty_shipped, price AS unit_price_usd, cost AS unit_cost_usd,
       coalesce(extended_price_usd, 0) AS extended_price_usd,
       (coalesce(s.qty_shipped, 0) * price)::DECIMAL(28, 2) AS shipped_value_usd,
       (coalesce(s.qty_shipped, 0) * cost)::DECIMAL(28, 2) AS cost_value_usd,
       (coalesce(d.qty_lost_sale, 0) * price)::DECIMAL(28, 2) AS lost_sale_value_usd,
       CASE WHEN d.qty_backordered > 0 THEN (last_fill_date - demand_date)::INT END AS backorder_days,
       (d.qty_filled_from_stock = qty_ordered) IS TRUE AS is_filled_from_stock
FROM lines AS s LEFT JOIN clean_demand_lines AS d USING (sales_order_id, so_line)
