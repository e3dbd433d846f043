CASE WHEN part_number_key($1) SIMILAR TO '([1-9][0-9][0-9]|[1-9][A-Z])[0-9]{4}'
     THEN left(part_number_key($1), -4) || '-' || right(part_number_key($1), 4) END
