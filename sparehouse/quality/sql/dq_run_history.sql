WITH runs AS (
    SELECT load_day, rule_id,
           (SELECT count(*) FROM suppliers_by_load_day AS s WHERE s.load_day = d.load_day) AS records_evaluated,
           (SELECT count(*) FROM supplier_issues_by_load_day AS i
            WHERE i.load_day = d.load_day AND i.rule_id = r.rule_id) AS records_failed
    FROM (SELECT DISTINCT loaded_at::DATE AS load_day, 'M-SU' AS source FROM supplier_master) AS d
    JOIN rule_list AS r USING (source)
)
SELECT dense_rank() OVER (ORDER BY load_day)::INT AS run_no, rule_id, load_day AS run_date,
       records_evaluated, records_failed,
       records_failed - lag(records_failed) OVER (PARTITION BY rule_id ORDER BY load_day) AS change_from_previous,
       sum(records_failed) OVER (PARTITION BY load_day)::BIGINT AS issues_found
FROM runs
