WITH limits (kpi_id, green, amber, divisor) AS (VALUES
    ('SVC-01', 0.92, 0.88, NULL), ('SVC-02', 0.88, 0.82, NULL), ('SVC-03', 0.95, 0.92, NULL),
    ('SVC-04', 0.01, 0.02, 'FIN-01'), ('SVC-05', 3, 7, NULL), ('SVC-06', 0.01, 0.03, NULL),
    ('INV-02b', 3, 2, NULL), ('INV-04', 0.05, 0.10, 'INV-01'), ('INV-05', 0.10, 0.20, NULL),
    ('SUP-01', 0.95, 0.85, NULL), ('SUP-03', 3, 7, NULL), ('SUP-04', 0.005, 0.01, NULL),
    ('SUP-06', 0.03, 0.06, NULL), ('FIN-02', 0.30, 0.25, NULL)
), rated AS (
    SELECT grid.branch_id, limits.*, if(divisor IS NULL, own.value, own.value / nullif(base.value, 0)) AS value
    FROM (SELECT branch_id, unnest((SELECT list(kpi_id) FROM limits)) AS kpi_id FROM clean_branches) AS grid
    JOIN limits ON limits.kpi_id = grid.kpi_id
    LEFT JOIN kpi_values AS own ON own.branch_id = grid.branch_id AND own.kpi_id = grid.kpi_id
    LEFT JOIN kpi_values AS base ON base.branch_id = grid.branch_id AND base.kpi_id = divisor
)
SELECT branch_id, kpi_id, value,
       CASE WHEN value IS NULL THEN NULL
            WHEN green > amber THEN CASE WHEN value >= green THEN 'Green' WHEN value >= amber THEN 'Amber'
                ELSE 'Red' END
            WHEN value < green OR (value = green AND kpi_id NOT IN ('SVC-04', 'INV-04', 'INV-05')) THEN 'Green'
            WHEN value <= amber THEN 'Amber' ELSE 'Red' END AS status
FROM rated
