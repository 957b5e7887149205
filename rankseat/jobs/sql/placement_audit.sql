-- Persons whose stored placement breaks a rule.
WITH ranked AS (
    SELECT *,
        CASE group_id WHEN pref_1 THEN 1 WHEN pref_2 THEN 2 WHEN pref_3 THEN 3 END AS true_rank,
        CASE pref_rank WHEN 1 THEN pref_1 WHEN 2 THEN pref_2 WHEN 3 THEN pref_3 END AS noted_group
    FROM persons LEFT JOIN placements USING (course_id, person_id)
)
SELECT course_id, person_id, CASE
    WHEN group_id IS NULL THEN 'unplaced'
    WHEN true_rank IS NULL THEN 'outside'
    WHEN noted_group IS DISTINCT FROM group_id THEN 'wrong_rank' END AS problem,
    group_id, pref_rank, true_rank
FROM ranked
WHERE problem IS NOT NULL
