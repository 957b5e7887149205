-- For each first choice, the groups that its applicants accept instead.
WITH applicants AS (
    SELECT *, count(*) OVER (PARTITION BY course_id, pref_1) AS first_choices FROM persons
),
wishes AS (
    SELECT *, unnest([2, 3]) AS rank, unnest([pref_2, pref_3]) AS fallback_group FROM applicants
)
SELECT w.course_id, pref_1 AS first_group, fallback_group,
    count(*) FILTER (rank = 2) AS as_second,
    count(*) FILTER (rank = 3) AS as_third,
    count(DISTINCT person_id) AS willing,
    willing / first_choices AS share
FROM wishes w
SEMI JOIN course_groups a ON a.course_id = w.course_id AND a.group_id = pref_1
SEMI JOIN course_groups b ON b.course_id = w.course_id AND b.group_id = fallback_group
WHERE fallback_group <> pref_1
GROUP BY w.course_id, pref_1, fallback_group, first_choices
