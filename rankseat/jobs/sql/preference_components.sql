-- The sets of groups that preference lists connect, by transitive closure.
WITH RECURSIVE named AS (
    SELECT * FROM (SELECT *, unnest([pref_1, pref_2, pref_3]) AS group_id FROM persons)
    SEMI JOIN course_groups USING (course_id, group_id)
),
links AS (
    SELECT DISTINCT course_id, a.group_id, b.group_id AS neighbour
    FROM named a JOIN named b USING (course_id, person_id)
),
reach (course_id, origin, group_id) AS (
    SELECT course_id, group_id, group_id FROM course_groups
    UNION
    SELECT course_id, origin, neighbour FROM reach JOIN links USING (course_id, group_id)
    WHERE neighbour > origin
),
labels AS (SELECT course_id, group_id, min(origin) AS component_id FROM reach GROUP BY ALL),
totals AS (
    SELECT course_id, component_id, count(DISTINCT group_id) AS component_groups,
        count(DISTINCT person_id) AS component_persons
    FROM labels LEFT JOIN named USING (course_id, group_id)
    GROUP BY ALL
)
SELECT course_id, group_id, component_id, component_groups, component_persons
FROM labels JOIN totals USING (course_id, component_id)
