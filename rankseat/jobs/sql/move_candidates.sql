-- Everyone in an overfull group whose second or third choice is available.
WITH sizes AS (
    SELECT course_id, group_id, count(person_id) AS members, coalesce(capacity, 20) AS capacity
    FROM course_groups
    LEFT JOIN placements USING (course_id, group_id)
    LEFT JOIN courses USING (course_id)
    GROUP BY ALL
),
overfull AS (SELECT * FROM sizes WHERE members > capacity),
available AS (SELECT * FROM sizes WHERE members BETWEEN 1 AND capacity - 1),
placed AS (SELECT * FROM placements JOIN persons USING (course_id, person_id))
SELECT p.course_id, person_id, new_rank, s.group_id AS src, d.group_id AS dst,
    s.members AS src_members, d.members AS dst_members
FROM (SELECT *, unnest([2, 3]) AS new_rank, unnest([pref_2, pref_3]) AS wanted FROM placed) p
JOIN overfull s ON s.course_id = p.course_id AND s.group_id = p.group_id
JOIN available d ON d.course_id = p.course_id AND d.group_id = p.wanted
