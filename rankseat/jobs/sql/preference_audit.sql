-- Preferences that are wasted or wrong.
WITH wishes AS (
    SELECT *, unnest([1, 2, 3]) AS pref_rank, unnest([pref_1, pref_2, pref_3]) AS group_id
    FROM persons
),
opened AS (SELECT DISTINCT course_id, pref_1 AS group_id, true AS opens FROM persons),
listed AS (SELECT course_id, group_id, true AS is_listed FROM course_groups)
SELECT course_id, person_id, pref_rank, group_id, CASE
    WHEN group_id IS NULL THEN 'missing'
    WHEN pref_rank > 1 AND group_id = pref_1 OR pref_rank > 2 AND group_id = pref_2 THEN 'repeated'
    WHEN is_listed IS NULL THEN 'unlisted'
    WHEN opens IS NULL THEN 'never_opens' END AS problem
FROM wishes
LEFT JOIN listed USING (course_id, group_id)
LEFT JOIN opened USING (course_id, group_id)
WHERE problem IS NOT NULL
