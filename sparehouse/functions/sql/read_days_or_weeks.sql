CASE WHEN upper($1) LIKE '%WK%' THEN try_cast(regexp_extract(trimmed($1), '^[0-9]+') AS BIGINT) * 7
     ELSE trunc(read_number($1))::BIGINT END
