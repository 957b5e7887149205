-- The lines of every course's text report.
WITH sizes AS (
    SELECT course_id, group_id, count(person_id) AS members, coalesce(capacity, 20) AS capacity
    FROM course_groups
    LEFT JOIN placements USING (course_id, group_id)
    LEFT JOIN courses USING (course_id)
    GROUP BY ALL
),
placed AS (SELECT * FROM placements JOIN persons USING (course_id, person_id)),
reported AS (
    SELECT course_id, coalesce(capacity, 20) AS capacity, show_rank
    FROM (SELECT course_id FROM course_groups UNION SELECT course_id FROM placements)
    LEFT JOIN courses USING (course_id)
),
lines (course_id, place, line) AS (
    SELECT course_id, [1, group_id, 1], concat(
        '== (', group_id, ') ',
        regexp_replace(group_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ' =='
    )
    FROM course_groups
    UNION ALL
    SELECT course_id, [1, group_id, 2, person_id],
        person_id || if(show_rank, ' (' || coalesce(pref_rank::VARCHAR, 'None') || ')', '')
    FROM placed JOIN course_groups USING (course_id, group_id) JOIN reported USING (course_id)
    UNION ALL
    SELECT course_id, [1, group_id, 3], '' FROM course_groups
    UNION ALL
    SELECT DISTINCT course_id, [2], '== Overfull groups ==' FROM sizes WHERE members > capacity
    UNION ALL
    SELECT course_id, [3, -members, group_id], group_id::VARCHAR FROM sizes WHERE members > capacity
    UNION ALL
    SELECT course_id, [4], 'group member maximum: ' || capacity FROM reported
    UNION ALL
    SELECT course_id, [5], 'preferences sastisfied: ' || count(*) FILTER (group_id = pref_1)
        || '/' || count(*) FILTER (group_id = pref_2) || '/' || count(*) FILTER (group_id = pref_3)
    FROM reported LEFT JOIN placed USING (course_id)
    GROUP BY course_id
)
SELECT course_id, row_number() OVER (PARTITION BY course_id ORDER BY place) AS line_no, line
FROM lines
