-- uses: raw_snapshots=land_daily_snapshots responses=feed_documents clean_counts
SELECT d.*, coalesce(match_rows, 0) AS match_rows, coalesce(innings_rows, 0) AS innings_rows
FROM raw_snapshots d LEFT JOIN clean_counts USING (feed_id, run_date)
