-- Applicants against usable seats per course.
WITH sizes AS (
    SELECT course_id, group_id, group_name, count(person_id) AS members,
        coalesce(capacity, 20) AS capacity
    FROM course_groups
    LEFT JOIN (SELECT *, pref_1 AS group_id FROM persons) USING (course_id, group_id)
    LEFT JOIN courses USING (course_id)
    GROUP BY ALL
),
applied AS (SELECT course_id, count(*) AS persons FROM persons GROUP BY ALL),
known AS (
    SELECT course_id FROM courses
    UNION SELECT course_id FROM persons
    UNION SELECT course_id FROM course_groups
)
SELECT course_id, coalesce(c.capacity, 20) AS capacity, coalesce(persons, 0) AS applicants,
    (applicants - coalesce(sum(members), 0))::BIGINT AS strays,
    coalesce(sum(s.capacity), 0)::BIGINT AS seats,
    coalesce(sum(s.capacity) FILTER (members > 0), 0)::BIGINT AS usable_seats,
    coalesce(sum(members - s.capacity) FILTER (members > s.capacity), 0)::BIGINT AS excess,
    greatest(applicants - strays - usable_seats, 0) AS shortfall
FROM known
LEFT JOIN courses c USING (course_id)
LEFT JOIN applied USING (course_id)
LEFT JOIN sizes s USING (course_id)
GROUP BY course_id, c.capacity, persons
