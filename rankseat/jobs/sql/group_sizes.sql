-- The members of every listed group that has any, largest first.
SELECT course_id, group_id, group_name, count(*) AS members,
    row_number() OVER (PARTITION BY course_id ORDER BY count(*) DESC, group_id) AS position
FROM course_groups JOIN placements USING (course_id, group_id)
GROUP BY course_id, group_id, group_name
