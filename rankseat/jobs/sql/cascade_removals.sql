-- What the removals do to each placement.
WITH gone_persons AS (SELECT * FROM persons SEMI JOIN removals USING (course_id, person_id)),
gone_groups AS (SELECT * FROM course_groups SEMI JOIN removals USING (course_id, group_id))
SELECT p.course_id, p.person_id, p.group_id, CASE
    WHEN who.person_id IS NOT NULL THEN 'person_removed'
    WHEN g.group_id IS NOT NULL THEN 'group_removed'
    ELSE 'kept' END AS outcome
FROM placements p
LEFT JOIN gone_persons who ON who.course_id = p.course_id AND who.person_id = p.person_id
LEFT JOIN gone_groups g ON g.course_id = p.course_id AND g.group_id = p.group_id
