try_strptime($1::VARCHAR, '%Y%m%d')::DATE
