CASE WHEN $1 SIMILAR TO '[12][0-9]{3}-[0-9]{2}-[0-9]{2}' THEN try_cast($1 AS DATE) END
