SELECT source_cell, read_int(c01) AS override_id, branch_id, c04 AS scope_level, c05 AS scope_value,
       coalesce(read_date(c06), [
           m FOR m IN [date_trunc('month', submitted_date) + to_months(n::INT) FOR n IN range(12)]
           IF upper(trimmed(c06)) IN (upper(strftime(m, '%b')), upper(strftime(m, '%B')))][1]::DATE) AS forecast_month,
       round(percentage, 2)::DECIMAL(6, 2) AS adjustment_pct, c08 AS reason,
       (SELECT min(c10) FROM override_entries AS other
        WHERE replace(replace(replace(lower(other.c10), '. ', ''), '-', ''), ' ', '')
              = nullif(regexp_extract(lower(own.c12), 'membership\|(.*?)@', 1), '')) AS submitted_by,
       submitted_date,
       CASE WHEN upper(trimmed(c09)) IN ('APPROVED', '0') THEN 'Approved'
            WHEN upper(trimmed(c09)) IN ('REJECTED', '1') THEN 'Rejected'
            WHEN upper(trimmed(c09)) IN ('PENDING', '2') THEN 'Pending' END AS approval_status, c10 AS approved_by
FROM (SELECT *, read_date(c11) AS submitted_date FROM placed_overrides WHERE held_for IS NULL) AS own
