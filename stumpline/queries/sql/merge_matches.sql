-- uses: daily_match_winners
SELECT * EXCLUDE (run_date) FROM daily_match_winners
QUALIFY run_date = max(run_date) OVER (PARTITION BY match_id, fetch_date)
UNION ALL
SELECT b.* FROM main.cricket_matches b
ANTI JOIN daily_match_winners w ON b.match_id = w.match_id AND b.fetch_date IS NOT DISTINCT FROM w.fetch_date
