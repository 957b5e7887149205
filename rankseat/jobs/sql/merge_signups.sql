-- The persons after each one's newest sign-up event.
WITH newest AS (
    SELECT * FROM signup_events
    QUALIFY 1 = row_number() OVER (
        PARTITION BY course_id, person_id ORDER BY event_time DESC, event_id DESC
    )
)
SELECT course_id, person_id, name, pref_1, pref_2, pref_3, 'unchanged' AS change
FROM persons ANTI JOIN newest USING (course_id, person_id)
UNION ALL
SELECT e.course_id, e.person_id, e.name, e.pref_1, e.pref_2, e.pref_3, CASE
    WHEN p.person_id IS NULL THEN 'inserted'
    WHEN e.name IS DISTINCT FROM p.name OR e.pref_1 IS DISTINCT FROM p.pref_1
        OR e.pref_2 IS DISTINCT FROM p.pref_2 OR e.pref_3 IS DISTINCT FROM p.pref_3 THEN 'updated'
    ELSE 'unchanged' END
FROM newest e LEFT JOIN persons p ON p.course_id = e.course_id AND p.person_id = e.person_id
WHERE NOT withdrawn
