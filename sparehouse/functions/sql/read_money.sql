CASE WHEN trim(regexp_replace($1, '[,$]', '', 'g'), ' ') SIMILAR TO '[+-]?[0-9]{1,12}(\.[0-9]+)?'
     THEN try_cast(regexp_replace($1, '[,$]', '', 'g') AS DECIMAL(14, 2)) END
