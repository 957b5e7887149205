-- One roster per listed group.
WITH placed AS (SELECT * FROM placements JOIN persons USING (course_id, person_id))
SELECT course_id, group_id,
    regexp_replace(group_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS group_name,
    count(person_id) AS members,
    coalesce(string_agg(person_id::VARCHAR, ',' ORDER BY person_id), '') AS roster
FROM course_groups LEFT JOIN placed USING (course_id, group_id)
GROUP BY ALL
