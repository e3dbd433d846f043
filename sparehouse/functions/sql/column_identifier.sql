regexp_replace(lower(trim(regexp_replace($1, '[^A-Za-z0-9]+', '_', 'g'), '_')), '^([0-9]|$)', 'c_\1')
