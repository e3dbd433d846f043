nullif(trim($1, ' '), '')
