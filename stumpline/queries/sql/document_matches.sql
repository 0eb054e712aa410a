-- uses: clean_daily_matches
SELECT * EXCLUDE (feed_id) FROM clean_daily_matches
