SELECT kpi_id, value,
       CASE WHEN value IS NULL THEN '-'
            WHEN kpi_id IN ('SVC-04', 'INV-01', 'INV-04', 'FIN-01') THEN
                '$' || if(abs(value) >= 1e6, round(exact * 0.000001, 1) || 'M', round(exact * 0.001, 0) || 'K')
            WHEN kpi_id IN ('SVC-05', 'SUP-02', 'SUP-03') THEN round(exact, 1)::VARCHAR
            WHEN kpi_id IN ('INV-02', 'INV-02b') THEN round(exact, 2) || 'x'
            WHEN kpi_id = 'SUP-04' THEN round(exact * 100, 2) || '%'
            ELSE round(exact * 100, 1) || '%' END AS display
FROM (SELECT *, value::DECIMAL(36, 10) AS exact FROM kpi_values WHERE branch_id IS NULL)
