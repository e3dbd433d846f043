$1 LIKE ' %' OR $1 LIKE '% '
