-- uses: responses=valid_polls listed_matches staged_scores=listed_innings sized_scores
WITH numbered AS (
    SELECT *, row_number() OVER (
               PARTITION BY poll_id, match_id ORDER BY team_name NULLS FIRST, position, batting_order
           )::INT AS innings_order
    FROM sized_scores
    QUALIFY fits
)
SELECT match_id, innings_order, team_name, runs, wickets, overs FROM numbered
QUALIFY row_number() OVER (PARTITION BY match_id, innings_order ORDER BY fetched_at DESC, poll_id DESC) = 1
UNION ALL
SELECT * FROM main.cricket_score ANTI JOIN numbered USING (match_id, innings_order)
