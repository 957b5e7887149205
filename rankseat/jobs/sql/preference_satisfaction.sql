-- Per course, the placed persons who are in each of their preferences.
WITH placed AS (SELECT * FROM placements JOIN persons USING (course_id, person_id))
SELECT course_id, count(person_id) AS placed,
    count(*) FILTER (group_id = pref_1) AS first_met,
    count(*) FILTER (group_id = pref_2) AS second_met,
    count(*) FILTER (group_id = pref_3) AS third_met
FROM (SELECT course_id FROM courses UNION SELECT course_id FROM placements)
LEFT JOIN placed USING (course_id)
GROUP BY course_id
