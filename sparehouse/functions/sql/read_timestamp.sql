CASE WHEN trimmed($1) SIMILAR TO '[12][0-9]{3}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'
     THEN try_cast($1 AS TIMESTAMP) ELSE read_date($1)::TIMESTAMP END
