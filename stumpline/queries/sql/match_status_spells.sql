-- uses: match_sightings
WITH marked AS (
    SELECT *, row_number() OVER in_turn = 1 OR status IS DISTINCT FROM lag(status) OVER in_turn AS is_new
    FROM match_sightings WINDOW in_turn AS (PARTITION BY match_id ORDER BY fetched_at, poll_id)
), numbered AS (
    SELECT *, sum(is_new::INT) OVER (PARTITION BY match_id ORDER BY fetched_at, poll_id)::INT AS spell_no FROM marked
)
SELECT match_id, spell_no, status, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY match_id ORDER BY spell_no) AS valid_to, count(*) AS sightings
FROM numbered GROUP BY match_id, spell_no, status
