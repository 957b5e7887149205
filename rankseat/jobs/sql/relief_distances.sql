-- The shortest chain from each overfull group to an available one, by breadth-first search.
WITH RECURSIVE sizes AS (
    SELECT course_id, group_id, count(person_id) AS members, coalesce(capacity, 20) AS capacity
    FROM course_groups
    LEFT JOIN placements USING (course_id, group_id)
    LEFT JOIN courses USING (course_id)
    GROUP BY ALL
),
overfull AS (SELECT * FROM sizes WHERE members > capacity),
available AS (SELECT * FROM sizes WHERE members BETWEEN 1 AND capacity - 1),
placed AS (SELECT * FROM placements JOIN persons USING (course_id, person_id)),
steps AS (
    SELECT DISTINCT course_id, group_id, unnest([pref_1, pref_2, pref_3]) AS wanted
    FROM placed SEMI JOIN course_groups USING (course_id, group_id)
),
reached (course_id, group_id, chain_length, dst) USING KEY (course_id, group_id) AS (
    SELECT course_id, group_id, 0, group_id FROM available
    UNION ALL
    SELECT s.course_id, s.group_id, min(r.chain_length) + 1, min(r.dst)
    FROM steps s
    JOIN reached r ON r.course_id = s.course_id AND r.group_id = s.wanted
    ANTI JOIN recurring.reached seen ON seen.course_id = s.course_id AND seen.group_id = s.group_id
    GROUP BY s.course_id, s.group_id
)
SELECT course_id, group_id, members - capacity AS excess, chain_length, dst
FROM overfull LEFT JOIN reached USING (course_id, group_id)
