date_trunc('month', date_of_key($1))::DATE
