-- The roster of every listed group, a thousand members to a page.
WITH paged AS (
    SELECT course_id, group_id, person_id,
        (row_number() OVER (PARTITION BY course_id, group_id ORDER BY person_id) + 999) // 1000
            AS page
    FROM placements JOIN persons USING (course_id, person_id)
)
SELECT course_id, group_id,
    regexp_replace(group_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS group_name,
    coalesce(page, 1) AS page, count(person_id) AS members,
    coalesce(string_agg(person_id::VARCHAR, ',' ORDER BY person_id), '') AS roster
FROM course_groups LEFT JOIN paged USING (course_id, group_id)
GROUP BY ALL
