-- uses: daily_score_winners
SELECT * EXCLUDE (run_date) FROM daily_score_winners
QUALIFY run_date = max(run_date) OVER (PARTITION BY match_id, innings_order)
UNION ALL
SELECT * FROM main.cricket_score ANTI JOIN daily_score_winners USING (match_id, innings_order)
