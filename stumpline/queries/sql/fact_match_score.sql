-- uses: fact_matches scored_innings
SELECT match_id, match_name, matchtype, match_date, match_time, result_type, status,
       team_name, innings, score, overs, run_rate
FROM fact_matches JOIN scored_innings USING (match_id)
