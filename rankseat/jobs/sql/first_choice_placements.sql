-- Everyone in their first choice.
SELECT course_id, person_id, pref_1 AS group_id, 1 AS pref_rank
FROM persons
