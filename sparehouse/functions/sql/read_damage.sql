round(try_cast(regexp_extract(trimmed($1), '^([+-]?[0-9]{1,12}(\.[0-9]+)?) *[KMB]?$', 1) AS DECIMAL(24, 12))
      * CASE right(trimmed($1), 1) WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 WHEN 'B' THEN 1000000000 ELSE 1 END, 2
)::DECIMAL(28, 2)
