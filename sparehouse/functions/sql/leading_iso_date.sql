CASE WHEN left($1, 10) SIMILAR TO '[12][0-9]{3}-[0-9]{2}-[0-9]{2}' THEN try_cast(left($1, 10) AS DATE) END
