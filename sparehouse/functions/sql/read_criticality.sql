CASE WHEN upper(trimmed($1)) IN ('HIGH', 'HI', 'CRITICAL') THEN 'High'
     WHEN upper(trimmed($1)) IN ('MEDIUM', 'MED') THEN 'Medium'
     WHEN upper(trimmed($1)) = 'LOW' THEN 'Low' END
