-- The demand for every listed group at each rank.
WITH named AS (
    SELECT *, count(*) OVER (PARTITION BY course_id, person_id) AS usable
    FROM (SELECT DISTINCT *, unnest([pref_1, pref_2, pref_3]) AS group_id FROM persons)
    SEMI JOIN course_groups USING (course_id, group_id)
)
SELECT course_id, group_id,
    count(*) FILTER (group_id = pref_1) AS first_choices,
    count(*) FILTER (group_id = pref_2) AS second_choices,
    count(*) FILTER (group_id = pref_3) AS third_choices,
    count(person_id) AS interested,
    count(*) FILTER (usable = 1) AS only_choice,
    first_choices / coalesce(capacity, 20) AS pressure
FROM course_groups
LEFT JOIN named USING (course_id, group_id)
LEFT JOIN courses USING (course_id)
GROUP BY course_id, group_id, capacity
