CASE WHEN trimmed($1) SIMILAR TO '[+-]?[0-9]{1,12}' THEN try_cast($1 AS BIGINT) END
