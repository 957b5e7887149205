-- Every group's numbered member list.
SELECT course_id, group_id,
    row_number() OVER (PARTITION BY course_id, group_id ORDER BY person_id) AS position,
    person_id, name, pref_rank
FROM placements JOIN persons USING (course_id, person_id)
WHERE group_id IS NOT NULL
