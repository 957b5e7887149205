-- Possible chains summed up as routes between three groups.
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
wishes AS (
    SELECT course_id, group_id, rank, wanted, count(*) AS persons
    FROM (SELECT *, unnest([2, 3]) AS rank, unnest([pref_2, pref_3]) AS wanted FROM placed)
    GROUP BY ALL
)
SELECT a.course_id, a.rank AS mover_rank, b.rank AS displaced_rank,
    a.group_id AS src, b.group_id AS via, d.group_id AS dst,
    a.persons AS movers, b.persons AS displaceable,
    least(a.persons, b.persons, s.members - s.capacity, d.capacity - d.members) AS relief
FROM wishes a
JOIN overfull s ON s.course_id = a.course_id AND s.group_id = a.group_id
JOIN wishes b ON b.course_id = a.course_id AND b.group_id = a.wanted
JOIN available d ON d.course_id = b.course_id AND d.group_id = b.wanted
ANTI JOIN overfull v ON v.course_id = b.course_id AND v.group_id = b.group_id
WHERE d.group_id <> b.group_id
