WITH kinds AS (
    SELECT *, CASE WHEN part_category IN ('Filtration', 'Lubricants', 'Fasteners', 'Wear Steel') THEN 1
                   WHEN part_category IN ('Driveline', 'Wheels', 'Running Gear') THEN 3 ELSE 2 END AS kind,
           least(MAP {'High': 0.97, 'Medium': 0.93, 'Low': 0.88}[criticality] + [0.02, 0, -0.03][kind], 0.97) AS usual
    FROM clean_parts WHERE part_category IS NOT NULL AND criticality IS NOT NULL
)
SELECT part_id, usual::DECIMAL(4, 3) AS service_level_target, [7, 14, 30][kind] AS review_cycle_days,
       [10, 5, 0][kind] AS min_days_of_supply, [45, 60, 90][kind] AS max_days_of_supply,
       (planned.service_level_target - usual)::DECIMAL(4, 3) AS service_level_gap
FROM kinds LEFT JOIN clean_inventory_policy AS planned USING (part_category, criticality)
