-- uses: sized_scores
SELECT * EXCLUDE (fits) FROM sized_scores WHERE fits
QUALIFY row_number() OVER (
    PARTITION BY match_id, innings_order, run_date ORDER BY team_name DESC, runs DESC, wickets DESC, overs DESC) = 1
