-- The placements after the valid chain orders that no earlier one blocks.
WITH valid AS (
    SELECT DISTINCT o.*
    FROM chain_orders o
    JOIN placements m ON m.course_id = o.course_id AND m.person_id = o.mover_id
    JOIN placements d ON d.course_id = o.course_id AND d.person_id = o.displaced_id
    WHERE o.mover_id <> o.displaced_id AND d.group_id = o.via_group
),
legs AS (
    SELECT course_id, chain_id, unnest([mover_id, displaced_id]) AS person_id,
        unnest([via_group, dst_group]) AS group_id,
        unnest([mover_rank, displaced_rank]) AS pref_rank
    FROM valid o
    WHERE NOT EXISTS (
        SELECT 1 FROM valid e
        WHERE e.course_id = o.course_id AND e.chain_id < o.chain_id
            AND list_has_any([e.mover_id, e.displaced_id], [o.mover_id, o.displaced_id])
    )
)
SELECT course_id, person_id, if(chain_id IS NULL, p.group_id, l.group_id) AS group_id,
    if(chain_id IS NULL, p.pref_rank, l.pref_rank) AS pref_rank, chain_id
FROM placements p LEFT JOIN legs l USING (course_id, person_id)
