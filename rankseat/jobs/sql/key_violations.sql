-- Ids that stand on several good lines of one file.
WITH lines AS (
    SELECT 'person' AS kind, * FROM person_lines
    UNION ALL
    SELECT 'group', * FROM group_lines
),
split AS (
    SELECT *, [
        CASE WHEN starts_with(field, '"')
            THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
            ELSE field END
        FOR field IN regexp_extract_all(';' || line, ';((?:"(?:[^"]|"")*"?)?[^;]*)', 1)
    ] AS fields
    FROM lines
),
typed AS (
    SELECT *, [
        CASE WHEN regexp_full_match(field, ' *[+-]?[0-9]+ *') THEN try_cast(field AS BIGINT) END
        FOR field IN fields
    ] AS numbers
    FROM split
)
SELECT kind, course_id, numbers[2] AS key_id, count(*) AS occurrences,
    count(DISTINCT line) AS variants, min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM typed
WHERE numbers[2] IS NOT NULL AND if(kind = 'person', len(fields) >= 5, len(fields) = 2)
GROUP BY ALL
HAVING count(*) > 1
