[CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
 FOR field IN regexp_extract_all(',' || $1, ',((?:"[^"]*")+|[^,]*)', 1)]
