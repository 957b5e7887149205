-- The groups with more members than seats, largest first.
WITH sizes AS (
    SELECT course_id, group_id, group_name, count(person_id) AS members,
        coalesce(capacity, 20) AS capacity
    FROM course_groups
    LEFT JOIN placements USING (course_id, group_id)
    LEFT JOIN courses USING (course_id)
    GROUP BY ALL
)
SELECT course_id, group_id, group_name, members, members - capacity AS excess,
    row_number() OVER (PARTITION BY course_id ORDER BY members DESC, group_id) AS position
FROM sizes
WHERE members > capacity
