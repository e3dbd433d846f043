SELECT demand_id, sales_order_id, so_line, branch_id, part_id, demand_date, raw.demand_source, qty_demanded,
       if(qty_filled_from_stock > qty_demanded, qty_demanded - qty_backordered - qty_lost_sale, qty_filled_from_stock)
           AS qty_filled_from_stock,
       qty_backordered, qty_backorder_filled, last_fill_date, qty_lost_sale, raw.fill_status
FROM repaired_demand WHERE NOT is_held
