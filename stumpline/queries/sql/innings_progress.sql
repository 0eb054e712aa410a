-- uses: innings_sightings
SELECT *, least(runs_added, wickets_added, balls_added) < 0 AS went_back
FROM (
    SELECT match_id, batting_order, poll_id, fetched_at, runs, wickets, balls,
           runs - lag(runs, 1, 0) OVER in_turn AS runs_added,
           wickets - lag(wickets, 1, 0) OVER in_turn AS wickets_added,
           balls - lag(balls, 1, 0) OVER in_turn AS balls_added
    FROM innings_sightings WHERE runs IS NOT NULL AND wickets IS NOT NULL AND balls IS NOT NULL
    WINDOW in_turn AS (PARTITION BY match_id, batting_order ORDER BY fetched_at, poll_id)
    QUALIFY row_number() OVER in_turn = 1 OR runs_added <> 0 OR wickets_added <> 0 OR balls_added <> 0
)
