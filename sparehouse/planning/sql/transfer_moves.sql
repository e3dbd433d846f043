WITH queued AS (
    SELECT *, sum(spare) OVER (PARTITION BY part_id ORDER BY spare DESC, branch_id) AS given,
           sum(need) OVER (PARTITION BY part_id ORDER BY need DESC, branch_id) AS taken
    FROM stock_imbalances
)
SELECT part_id, d.branch_id AS donor_branch_id, r.branch_id AS receiving_branch_id,
       (least(d.given, r.taken) - greatest(d.given - d.spare, r.taken - r.need))::BIGINT AS move_qty,
       (move_qty * d.cost)::DECIMAL(28, 2) AS move_value_usd
FROM queued AS d JOIN queued AS r USING (part_id) WHERE move_qty > 0
