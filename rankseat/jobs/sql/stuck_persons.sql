-- Members of overfull groups whom no move or chain helps.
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
ways_out AS (
    SELECT course_id, group_id FROM available
    UNION
    SELECT p.course_id, p.group_id
    FROM (SELECT *, unnest([pref_2, pref_3]) AS wanted FROM placed) p
    JOIN available d ON d.course_id = p.course_id AND d.group_id = p.wanted
    ANTI JOIN overfull v ON v.course_id = p.course_id AND v.group_id = p.group_id
)
SELECT p.course_id, person_id, p.group_id,
    CASE
        WHEN pref_2 IS NULL THEN 'missing'
        WHEN pref_2 = p.group_id THEN 'own'
        WHEN g2.members IS NULL THEN 'unlisted'
        WHEN g2.members = 0 THEN 'empty'
        WHEN g2.members > g2.capacity THEN 'overfull'
        ELSE 'full' END AS second_state,
    CASE
        WHEN pref_3 IS NULL THEN 'missing'
        WHEN pref_3 = p.group_id THEN 'own'
        WHEN g3.members IS NULL THEN 'unlisted'
        WHEN g3.members = 0 THEN 'empty'
        WHEN g3.members > g3.capacity THEN 'overfull'
        ELSE 'full' END AS third_state
FROM placed p
JOIN overfull s ON s.course_id = p.course_id AND s.group_id = p.group_id
LEFT JOIN sizes g2 ON g2.course_id = p.course_id AND g2.group_id = pref_2
LEFT JOIN sizes g3 ON g3.course_id = p.course_id AND g3.group_id = pref_3
ANTI JOIN ways_out w2 ON w2.course_id = p.course_id AND w2.group_id = pref_2
ANTI JOIN ways_out w3 ON w3.course_id = p.course_id AND w3.group_id = pref_3
