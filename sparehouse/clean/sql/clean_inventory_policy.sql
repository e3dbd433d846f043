WITH entries AS (
    SELECT * FROM sheet_rows WHERE workbook = 'inventory_policy' AND excel_row BETWEEN 6 AND 17
), blocks (category, criticality, service, review, shortest, longest) AS (
    SELECT c01, 'High', c02, c03, c04, c05 FROM entries
    UNION ALL SELECT c01, 'Medium', c06, c07, c08, c09 FROM entries
    UNION ALL SELECT c01, 'Low', c10, c11, c12, c13 FROM entries
), levels AS (
    SELECT *, if(bare != service OR read_number(bare) > 1, read_number(bare) * 0.01, read_number(bare)) AS fraction
    FROM (SELECT *, regexp_replace(service, '%$', '') AS bare FROM blocks)
)
SELECT * REPLACE (if(min_days_of_supply > max_days_of_supply, NULL, min_days_of_supply) AS min_days_of_supply)
FROM (
    SELECT CASE upper(trimmed(category)) WHEN 'WS' THEN 'Wear Steel' WHEN 'RUNING GEAR' THEN 'Running Gear'
                ELSE trimmed(category) END AS part_category, criticality,
           round(max(fraction) FILTER (fraction BETWEEN 0.5 AND 1), 3)::DECIMAL(4, 3) AS service_level_target,
           max(read_days_or_weeks(review)) AS review_cycle_days,
           max(read_days_or_weeks(shortest)) AS min_days_of_supply,
           max(read_days_or_weeks(longest)) AS max_days_of_supply
    FROM levels WHERE trimmed(category) IS NOT NULL GROUP BY ALL
)
