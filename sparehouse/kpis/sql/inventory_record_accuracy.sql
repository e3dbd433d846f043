SELECT branch_id, month_of_key(txn_date_key) AS month, count(*) AS counts,
       count(*) FILTER (difference = 0) AS accurate_counts, accurate_counts / counts AS accuracy,
       sum(adjusted)::DECIMAL(28, 2) AS adjusted_value_usd,
       CASE WHEN accuracy >= 0.97 THEN 'Green' WHEN accuracy >= 0.93 THEN 'Amber' ELSE 'Red' END AS status
FROM (
    SELECT branch_id, part_id, txn_date_key, max(abs(qty)) AS difference, sum(abs(value_usd)) AS adjusted
    FROM fact_inventory_transactions WHERE txn_type = 'Cycle Count Adjustment' AND txn_date_key != -1 GROUP BY ALL
)
GROUP BY 1, 2
