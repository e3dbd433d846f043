CASE WHEN $1 SIMILAR TO '[0-9]{2}-[A-Za-z]{3}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'
     THEN try_strptime(left($1, 7) || '20' || substr($1, 8), '%d-%b-%Y %H:%M:%S') END
