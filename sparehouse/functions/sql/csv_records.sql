regexp_extract_all($1, '(?:"[^"]*"|[^\r\n])+')
