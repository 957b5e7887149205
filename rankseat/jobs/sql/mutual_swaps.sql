-- Pairs of persons who sit in each other's first choice.
WITH placed AS (SELECT * FROM placements JOIN persons USING (course_id, person_id)),
willing AS (
    SELECT p.*,
        row_number() OVER (PARTITION BY p.course_id, p.group_id, pref_1 ORDER BY person_id) AS turn
    FROM placed p
    SEMI JOIN course_groups here ON here.course_id = p.course_id AND here.group_id = p.group_id
    SEMI JOIN course_groups there ON there.course_id = p.course_id AND there.group_id = p.pref_1
)
SELECT a.course_id, a.group_id AS group_a, b.group_id AS group_b,
    a.person_id AS person_a, b.person_id AS person_b
FROM willing a
JOIN willing b ON b.course_id = a.course_id AND b.turn = a.turn
    AND b.group_id = a.pref_1 AND b.pref_1 = a.group_id
WHERE a.group_id < b.group_id
