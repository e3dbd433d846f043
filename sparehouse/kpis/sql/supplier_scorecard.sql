WITH ordered AS (
    SELECT supplier_id, sum(line_value_usd) AS spend, avg(is_on_time::INT) AS on_time_rate,
           sum(actual_lead_time_days + 0 * planned_lead_time_days)
               / nullif(sum(planned_lead_time_days + 0 * actual_lead_time_days), 0) AS lead_time_ratio
    FROM fact_purchase_lines WHERE po_date_key BETWEEN 20251001 AND 20260930 GROUP BY ALL
), received AS (
    SELECT supplier_id, sum(qty_rejected) / nullif(sum(qty_received), 0) AS rejection_rate
    FROM fact_receipt_lines GROUP BY ALL
)
SELECT supplier_id, coalesce(spend, 0)::DECIMAL(28, 2) AS spend_usd, on_time_rate, lead_time_ratio, rejection_rate,
       (SELECT count(*) FROM clean_supplier_exceptions AS x
        WHERE x.supplier_id = s.supplier_id AND x.status = 'Open') AS open_exceptions,
       CASE WHEN on_time_rate < 0.85 OR lead_time_ratio > 1.2 OR rejection_rate > 0.01 THEN 'Red'
            WHEN on_time_rate < 0.95 OR lead_time_ratio > 1 OR rejection_rate > 0.005 THEN 'Amber'
            WHEN coalesce(on_time_rate, lead_time_ratio, rejection_rate) IS NOT NULL THEN 'Green' END AS status
FROM (SELECT supplier_id FROM fact_purchase_lines UNION SELECT supplier_id FROM fact_receipt_lines) AS s
LEFT JOIN ordered USING (supplier_id) LEFT JOIN received USING (supplier_id)
