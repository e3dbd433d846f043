CASE WHEN trimmed($1) SIMILAR TO '[+-]?[0-9]{1,12}(\.[0-9]+)?' THEN try_cast($1 AS DECIMAL(24, 12)) END
