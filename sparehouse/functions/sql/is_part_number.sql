$1 SIMILAR TO '([1-9][0-9][0-9]|[1-9][A-Z])-[0-9]{4}'
