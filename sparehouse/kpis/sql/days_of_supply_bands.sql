SELECT snapshot_date, branch_id, count(*) AS parts_with_demand, median(days_of_supply::DOUBLE) AS median_days,
       count(*) FILTER (band = 'green') AS green_parts, count(*) FILTER (band = 'amber') AS amber_parts,
       count(*) FILTER (band = 'red') AS red_parts
FROM (
    SELECT *, CASE WHEN days_of_supply BETWEEN coalesce(min_days_of_supply, 30) AND coalesce(max_days_of_supply, 90)
                   THEN 'green' WHEN days_of_supply < 15 OR days_of_supply > 180 THEN 'red' ELSE 'amber' END AS band
    FROM inventory_snapshot_daily JOIN clean_parts USING (part_id)
    LEFT JOIN clean_inventory_policy USING (part_category, criticality)
)
WHERE day(snapshot_date + 1) = 1 AND days_of_supply IS NOT NULL GROUP BY ALL
