-- Two placements of one person in the same time slot of a term.
WITH labelled AS (SELECT *, split_part(group_name, ',', 1) AS label FROM course_groups),
bookings AS (
    SELECT person_id, course_id, group_id, term, translate(
        regexp_replace(label, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS slot
    FROM placements JOIN labelled USING (course_id, group_id) JOIN courses USING (course_id)
)
SELECT person_id, a.course_id AS course_a, b.course_id AS course_b,
    a.group_id AS group_a, b.group_id AS group_b, term, slot
FROM bookings a JOIN bookings b USING (person_id, term, slot)
WHERE a.course_id < b.course_id AND slot <> ''
