SELECT part_number AS canonical_number, part_id AS numbered_part FROM part_crosswalk WHERE part_id = source_part_id
