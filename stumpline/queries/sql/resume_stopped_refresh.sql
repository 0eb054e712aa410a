-- uses: cricket_matches=merge_matches cricket_score=merge_scores mart_venue_stats
SELECT * FROM mart_venue_stats
