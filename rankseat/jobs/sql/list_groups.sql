-- The groups on offer in timetable order, with tidy names.
SELECT course_id, group_id,
    regexp_replace(group_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS group_name,
    row_number() OVER (PARTITION BY course_id ORDER BY group_id) AS position
FROM course_groups
