nullif(upper(rtrim($1, ' ')), '')
