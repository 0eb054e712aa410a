-- uses: listed_matches listed_innings
SELECT feed_id, run_date, match_rows, coalesce(innings_rows, 0) AS innings_rows, coalesce(runs, 0)::BIGINT AS total_runs
FROM (SELECT feed_id, run_date, count(*) AS match_rows FROM listed_matches GROUP BY ALL)
LEFT JOIN (SELECT feed_id, run_date, count(*) AS innings_rows, sum(runs) AS runs FROM listed_innings GROUP BY ALL)
    USING (feed_id, run_date)
