-- Seats for those without one, by first, then second, then third choice.
WITH leaving AS (SELECT * FROM persons SEMI JOIN removals USING (course_id, person_id)),
staying AS (SELECT * FROM persons ANTI JOIN removals USING (course_id, person_id)),
open_groups AS (
    SELECT course_id, group_id, coalesce(capacity, 20) AS capacity
    FROM course_groups
    ANTI JOIN removals USING (course_id, group_id)
    LEFT JOIN courses USING (course_id)
),
seats_0 AS (
    SELECT course_id, person_id, group_id, pref_rank
    FROM placements
    ANTI JOIN leaving USING (course_id, person_id)
    SEMI JOIN open_groups USING (course_id, group_id)
),
seats_1 AS (
    SELECT * FROM seats_0
    UNION ALL
    SELECT course_id, person_id, group_id, 1
    FROM (SELECT *, pref_1 AS group_id FROM staying ANTI JOIN seats_0 USING (course_id, person_id))
    JOIN open_groups USING (course_id, group_id)
    LEFT JOIN (SELECT course_id, group_id, count(*) AS taken FROM seats_0 GROUP BY ALL)
        USING (course_id, group_id)
    QUALIFY capacity - coalesce(taken, 0)
        >= row_number() OVER (PARTITION BY course_id, group_id ORDER BY person_id)
),
seats_2 AS (
    SELECT * FROM seats_1
    UNION ALL
    SELECT course_id, person_id, group_id, 2
    FROM (SELECT *, pref_2 AS group_id FROM staying ANTI JOIN seats_1 USING (course_id, person_id))
    JOIN open_groups USING (course_id, group_id)
    LEFT JOIN (SELECT course_id, group_id, count(*) AS taken FROM seats_1 GROUP BY ALL)
        USING (course_id, group_id)
    QUALIFY capacity - coalesce(taken, 0)
        >= row_number() OVER (PARTITION BY course_id, group_id ORDER BY person_id)
),
seats_3 AS (
    SELECT * FROM seats_2
    UNION ALL
    SELECT course_id, person_id, group_id, 3
    FROM (SELECT *, pref_3 AS group_id FROM staying ANTI JOIN seats_2 USING (course_id, person_id))
    JOIN open_groups USING (course_id, group_id)
    LEFT JOIN (SELECT course_id, group_id, count(*) AS taken FROM seats_2 GROUP BY ALL)
        USING (course_id, group_id)
    QUALIFY capacity - coalesce(taken, 0)
        >= row_number() OVER (PARTITION BY course_id, group_id ORDER BY person_id)
)
SELECT course_id, person_id, group_id, pref_rank
FROM staying
ANTI JOIN seats_0 USING (course_id, person_id)
LEFT JOIN seats_3 USING (course_id, person_id)
