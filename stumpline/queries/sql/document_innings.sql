-- uses: clean_daily_innings
SELECT * EXCLUDE (feed_id) FROM clean_daily_innings
