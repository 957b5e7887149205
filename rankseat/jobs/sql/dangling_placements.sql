-- Placements whose person or group does not exist.
SELECT course_id, person_id, group_id, 'person' AS reason
FROM placements ANTI JOIN persons USING (course_id, person_id)
UNION ALL
SELECT course_id, person_id, group_id, 'group'
FROM placements ANTI JOIN course_groups USING (course_id, group_id)
WHERE group_id IS NOT NULL
