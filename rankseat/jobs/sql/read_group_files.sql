-- Group lines as typed rows, with the status of each.
WITH split AS (
    SELECT *, [
        CASE WHEN starts_with(field, '"')
            THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                || regexp_replace(field, '^"(?:[^"]|"")*"?', '')
            ELSE field END
        FOR field IN regexp_extract_all(';' || line, ';((?:"(?:[^"]|"")*"?)?[^;]*)', 1)
    ] AS fields
    FROM group_lines
),
typed AS (
    SELECT *, [
        CASE WHEN regexp_full_match(field, ' *[+-]?[0-9]+ *') THEN try_cast(field AS BIGINT) END
        FOR field IN fields
    ] AS numbers
    FROM split
),
judged AS (
    SELECT *, CASE
        WHEN len(fields) < 2 THEN 'short'
        WHEN len(fields) > 2 THEN 'long'
        WHEN numbers[2] IS NULL THEN 'bad_id'
        ELSE 'ok' END AS status
    FROM typed
    WHERE line <> ''
)
SELECT line_id, course_id, status,
    if(status = 'ok', fields[1], NULL) AS group_name,
    if(status = 'ok', numbers[2], NULL) AS group_id
FROM judged
