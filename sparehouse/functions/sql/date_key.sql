coalesce(strftime($1, '%Y%m%d')::INT, -1)
