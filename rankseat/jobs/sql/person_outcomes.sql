-- How each person fared across their courses.
WITH ranked AS (
    SELECT person_id,
        CASE group_id WHEN pref_1 THEN 1 WHEN pref_2 THEN 2 WHEN pref_3 THEN 3 END AS rank
    FROM persons LEFT JOIN placements USING (course_id, person_id)
)
SELECT person_id, count(*) AS applications,
    count(*) FILTER (rank = 1) AS got_first,
    count(*) FILTER (rank IN (2, 3)) AS got_fallback,
    count(*) FILTER (rank IS NULL) AS missed,
    avg(rank) AS mean_rank,
    applications >= 2 AND got_first = 0 AS always_lost
FROM ranked
GROUP BY person_id
