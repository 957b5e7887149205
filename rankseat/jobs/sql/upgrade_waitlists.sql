-- Each group's waiting list of those who prefer it to where they are.
WITH sizes AS (
    SELECT course_id, group_id, count(person_id) AS members, coalesce(capacity, 20) AS capacity
    FROM course_groups
    LEFT JOIN placements USING (course_id, group_id)
    LEFT JOIN courses USING (course_id)
    GROUP BY ALL
),
ranked AS (
    SELECT course_id, person_id, unnest([1, 2, 3]) AS rank,
        unnest([pref_1, pref_2, pref_3]) AS wanted,
        CASE group_id WHEN pref_1 THEN 1 WHEN pref_2 THEN 2 WHEN pref_3 THEN 3 ELSE 4 END
            AS current_rank
    FROM persons LEFT JOIN placements USING (course_id, person_id)
),
wishes AS (
    SELECT course_id, person_id, wanted AS group_id, current_rank, min(rank) AS wanted_rank
    FROM ranked
    GROUP BY ALL
)
SELECT course_id, group_id, person_id, wanted_rank, current_rank, row_number() OVER (
    PARTITION BY course_id, group_id ORDER BY wanted_rank, current_rank DESC, person_id
) AS position, position <= capacity - members AS seat_free
FROM wishes JOIN sizes USING (course_id, group_id)
WHERE wanted_rank < current_rank
