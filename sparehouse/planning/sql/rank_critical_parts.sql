WITH candidates AS (
    SELECT part_id, product_family_name, sum(qty_lost_sale + qty_backordered)::BIGINT AS units_short,
           count(DISTINCT branch_id) AS branches, product_family_name IN ('Surface Mining', 'Deep Mining') AS is_mining
    FROM clean_demand_lines JOIN dim_part USING (part_id) WHERE criticality = 'High'
    GROUP BY part_id, product_family_name HAVING units_short > 0
), picked AS (
    (SELECT * FROM candidates ORDER BY units_short DESC, part_id LIMIT 110)
    UNION (SELECT * FROM candidates WHERE is_mining ORDER BY units_short DESC, part_id LIMIT 30)
)
SELECT * EXCLUDE (is_mining),
       if(is_mining OR product_family_name = 'Standby Power'
          OR units_short > (SELECT round(quantile_cont(units_short, 0.7), 6) FROM picked), 'P1', 'P2') AS priority,
       if(is_mining AND branches < 6, 'Southwest', 'ALL') AS scope
FROM picked
