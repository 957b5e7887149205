-- The placements after each person's latest move order.
WITH latest AS (
    SELECT * FROM move_orders
    QUALIFY 1 = row_number() OVER (
        PARTITION BY course_id, person_id ORDER BY issued_at DESC, move_id DESC
    )
)
SELECT course_id, person_id, if(move_id IS NULL, p.group_id, o.group_id) AS group_id,
    if(move_id IS NULL, p.pref_rank, o.pref_rank) AS pref_rank, move_id
FROM placements p LEFT JOIN latest o USING (course_id, person_id)
