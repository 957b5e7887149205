-- Whom to take out of each overfull group.
WITH sizes AS (
    SELECT course_id, group_id, count(person_id) AS members, coalesce(capacity, 20) AS capacity
    FROM course_groups
    LEFT JOIN placements USING (course_id, group_id)
    LEFT JOIN courses USING (course_id)
    GROUP BY ALL
)
SELECT course_id, group_id, row_number() OVER (
    PARTITION BY course_id, group_id
    ORDER BY if(pref_rank BETWEEN 1 AND 3, pref_rank, 4) DESC, person_id
) AS position, person_id, pref_rank
FROM placements JOIN sizes USING (course_id, group_id)
QUALIFY position <= members - capacity
