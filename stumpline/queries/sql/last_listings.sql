-- uses: responses=valid_polls every_listing=listed_matches
SELECT * FROM every_listing QUALIFY position = max(position) OVER (PARTITION BY poll_id, match_id)
