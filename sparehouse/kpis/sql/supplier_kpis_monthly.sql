SELECT supplier_id, month_of_key(po_date_key) AS month, count(*) AS po_lines, avg(is_on_time::INT) AS on_time_rate,
       avg(actual_lead_time_days) AS avg_lead_days, stddev_samp(actual_lead_time_days) AS lead_stddev_days,
       avg(actual_lead_time_days - planned_lead_time_days) AS lead_gap_days
FROM fact_purchase_lines WHERE po_date_key != -1 GROUP BY ALL
