SELECT date_key(order_timestamp) AS order_date_key, count(DISTINCT s.row_no) AS rows_checked,
       count(DISTINCT i.row_no) AS rows_failed, count(rule_id) AS issues, 1 - rows_failed / rows_checked AS dq_score
FROM typed_sales AS s LEFT JOIN dq_sales_order_issues AS i ON i.row_no = s.row_no
    AND rule_id BETWEEN 'E-SO-02' AND 'E-SO-10'
GROUP BY 1
