-- Each chain is walked one link at a time until it meets a part that it has already passed.
WITH RECURSIVE links AS (
    SELECT part_id, coalesce(
        (SELECT min(part_id) FROM part_records AS other
         WHERE own.is_superseded AND NOT other.is_superseded AND other.part_description = own.part_description
           AND left(other.part_number, -1) = left(own.part_number, -1)),
        (SELECT min(part_id) FROM part_records AS other WHERE other.number_key = own.number_key),
        part_id) AS target
    FROM part_records AS own
), walks (origin, passed, reached) AS (
    SELECT part_id, [part_id], target FROM links
    UNION ALL
    SELECT origin, list_append(passed, reached), target FROM walks JOIN links ON links.part_id = reached
    WHERE NOT list_contains(passed, reached)
)
SELECT origin AS source_part_id, list_min(passed[list_position(passed, reached):]) AS part_id,
       part_number, part_description, is_superseded
FROM walks JOIN part_records AS own ON own.part_id = origin
WHERE list_contains(passed, reached)
