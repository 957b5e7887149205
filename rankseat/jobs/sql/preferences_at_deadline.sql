-- Each preference list as it stood at the course's deadline.
WITH timed AS (
    SELECT e.*, coalesce(event_time > closes_at, false) AS too_late
    FROM signup_events e LEFT JOIN courses USING (course_id)
),
senders AS (
    SELECT course_id, person_id, count(DISTINCT event_id) FILTER (too_late) AS ignored_events
    FROM timed
    GROUP BY ALL
),
newest AS (
    SELECT * FROM timed
    WHERE NOT too_late
    QUALIFY 1 = row_number() OVER (
        PARTITION BY course_id, person_id ORDER BY event_time DESC, event_id DESC
    )
)
SELECT course_id, person_id,
    CASE withdrawn WHEN true THEN 'withdrawn' WHEN false THEN 'signed_up' ELSE 'too_late' END
        AS status,
    event_id, if(withdrawn, NULL, pref_1) AS pref_1, if(withdrawn, NULL, pref_2) AS pref_2,
    if(withdrawn, NULL, pref_3) AS pref_3, ignored_events
FROM senders LEFT JOIN newest USING (course_id, person_id)
