CASE WHEN $1 SIMILAR TO '[12][0-9]{3}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3])(:[0-5][0-9]){2}(Z|[+-][0-9]{2}:[0-9]{2})'
     THEN try_cast(left($1, 19) AS TIMESTAMP) - to_minutes(
         coalesce(try_cast(substr($1, 20, 3) AS INT) * 60 + try_cast(substr($1, 20, 1) || right($1, 2) AS INT), 0))
END
