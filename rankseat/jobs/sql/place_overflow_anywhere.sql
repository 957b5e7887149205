-- Each course's overflow, dealt to its emptiest groups.
WITH sizes AS (
    SELECT course_id, group_id, count(person_id) AS members, coalesce(capacity, 20) AS capacity
    FROM course_groups
    LEFT JOIN placements USING (course_id, group_id)
    LEFT JOIN courses USING (course_id)
    GROUP BY ALL
),
leavers AS (
    SELECT course_id, group_id, row_number() OVER (
        PARTITION BY course_id, group_id
        ORDER BY if(pref_rank BETWEEN 1 AND 3, pref_rank, 4) DESC, person_id
    ) AS position, person_id, pref_rank
    FROM placements JOIN sizes USING (course_id, group_id)
    QUALIFY position <= members - capacity
),
queue AS (
    SELECT course_id, person_id, group_id AS src, row_number() OVER (
        PARTITION BY course_id ORDER BY if(pref_rank BETWEEN 1 AND 3, pref_rank, 4) DESC, person_id
    ) AS turn
    FROM leavers
),
seats AS (
    SELECT *, row_number() OVER (PARTITION BY course_id ORDER BY dst_members, dst) AS turn
    FROM (
        SELECT course_id, group_id AS dst, unnest(range(members, capacity)) AS dst_members
        FROM sizes
    )
)
SELECT course_id, person_id, src, dst, dst_members
FROM queue LEFT JOIN seats USING (course_id, turn)
