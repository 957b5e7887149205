-- What became of the applications, by term and faculty, with totals.
WITH applications AS (
    SELECT coalesce(term, 'unknown') AS in_term, coalesce(faculty, 'unknown') AS at_faculty,
        group_id, CASE group_id WHEN pref_1 THEN 1 WHEN pref_2 THEN 2 WHEN pref_3 THEN 3 END AS rank
    FROM persons
    LEFT JOIN placements USING (course_id, person_id)
    LEFT JOIN courses USING (course_id)
)
SELECT
    CASE WHEN in_term IS NULL THEN 'total' WHEN at_faculty IS NULL THEN 'term' ELSE 'faculty' END
        AS level,
    coalesce(in_term, 'all') AS term,
    coalesce(at_faculty, 'all') AS faculty,
    count(*) AS applications,
    count(*) FILTER (rank = 1) AS got_first,
    count(*) FILTER (rank = 2) AS got_second,
    count(*) FILTER (rank = 3) AS got_third,
    count(*) FILTER (rank IS NULL AND group_id IS NOT NULL) AS outside,
    count(*) FILTER (group_id IS NULL) AS unplaced,
    got_first / count(*) AS first_share
FROM applications
GROUP BY ROLLUP (in_term, at_faculty)
HAVING count(*) > 0
