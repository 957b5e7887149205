-- Every chain in which both persons would go to their second choice.
WITH sizes AS (
    SELECT course_id, group_id, count(person_id) AS members, coalesce(capacity, 20) AS capacity
    FROM course_groups
    LEFT JOIN placements USING (course_id, group_id)
    LEFT JOIN courses USING (course_id)
    GROUP BY ALL
),
overfull AS (SELECT * FROM sizes WHERE members > capacity),
available AS (SELECT * FROM sizes WHERE members BETWEEN 1 AND capacity - 1),
placed AS (SELECT * FROM placements JOIN persons USING (course_id, person_id)),
wishes AS (SELECT *, pref_2 AS wanted FROM placed)
SELECT a.course_id, a.person_id AS mover_id, b.person_id AS displaced_id,
    a.group_id AS src, b.group_id AS via, d.group_id AS dst, d.members AS dst_members
FROM wishes a
JOIN overfull s ON s.course_id = a.course_id AND s.group_id = a.group_id
JOIN wishes b ON b.course_id = a.course_id AND b.group_id = a.wanted
JOIN available d ON d.course_id = b.course_id AND d.group_id = b.wanted
ANTI JOIN overfull v ON v.course_id = b.course_id AND v.group_id = b.group_id
