SELECT part_id, count(*) FILTER (spare > 0) AS donor_branches, count(*) FILTER (need > 0) AS receiving_branches,
       sum(spare)::BIGINT AS excess_qty, sum(need)::BIGINT AS need_qty, least(excess_qty, need_qty) AS movable_qty,
       (movable_qty * cost)::DECIMAL(28, 2) AS opportunity_usd
FROM stock_imbalances GROUP BY part_id, cost HAVING donor_branches > 0 AND receiving_branches > 0
