-- uses: mart_matches mart_venue_stats
SELECT match_id, match_name, status, match_date, team_1_score, team_2_score, current_overs,
       CASE WHEN result_type <> 'Live' THEN (DATE '2026-06-30' - match_date)::INT END AS days_overdue,
       country, flag_code, avg_innings_1_score
FROM mart_matches m
JOIN mart_venue_stats v ON m.venue_name IS NOT DISTINCT FROM v.venue_name AND m.city IS NOT DISTINCT FROM v.city
WHERE result_type ILIKE '%live%'
