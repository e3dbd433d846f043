nullif(array_to_string([kept FOR kept IN name_words($1) IF kept NOT IN ('BRANCH', 'STORE')], ' '), '')
