WITH poor AS (
    SELECT supplier_id, date_trunc('quarter', po_date)::DATE AS opened,
           avg(((last_receipt_date <= promised_date) IS TRUE)::INT) AS rate
    FROM clean_purchase_lines WHERE line_status = 'Closed' AND supplier_id IS NOT NULL AND po_date IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 20 AND rate < 0.75
), starts AS (
    SELECT * FROM poor
    QUALIFY lag(opened) OVER (PARTITION BY supplier_id ORDER BY opened) IS DISTINCT FROM opened - INTERVAL 3 MONTH
), spans AS (
    SELECT poor.supplier_id, starts.opened AS start_date,
           (max(poor.opened) + INTERVAL 3 MONTH)::DATE AS expected_resolution,
           count(*)::INT AS quarters, avg(poor.rate) AS on_time_rate
    FROM poor ASOF JOIN starts ON poor.supplier_id = starts.supplier_id AND poor.opened >= starts.opened GROUP BY 1, 2
)
SELECT *, if(round(on_time_rate, 12) < 0.6, 'High', 'Medium') AS impact,
       if(expected_resolution - 1 < '2026-04-01', 'Closed', 'Open') AS status,
       coalesce((SELECT part_category FROM clean_parts
           WHERE primary_supplier_id = supplier_id AND part_category IS NOT NULL
                 GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), 'Mixed') AS impacted_category
FROM spans
