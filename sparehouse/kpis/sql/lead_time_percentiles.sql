SELECT supplier_id, len(days) AS closed_lines, days[(len(days) * 50 + 99) // 100] AS p50_days,
       days[(len(days) * 90 + 99) // 100] AS p90_days, days[(len(days) * 99 + 99) // 100] AS p99_days
FROM (
    SELECT coalesce(f.supplier_id, '(all)') AS supplier_id, list_sort(list(actual_lead_time_days)) AS days
    FROM fact_purchase_lines AS f WHERE actual_lead_time_days IS NOT NULL GROUP BY ROLLUP (f.supplier_id)
)
WHERE days IS NOT NULL
