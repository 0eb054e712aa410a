-- uses: feed_documents clean_daily_matches clean_daily_innings
WITH rerun AS (
    SELECT run_date FROM feed_documents
    WHERE run_date IN (DATE '2026-07-08', DATE '2026-07-15') AND json_type(body, '$.data') = 'ARRAY'
), stored AS (
    SELECT run_date, true AS is_match, NULL::INT AS runs FROM staged_matches ANTI JOIN rerun USING (run_date)
    UNION ALL SELECT run_date, true, NULL FROM clean_daily_matches SEMI JOIN rerun USING (run_date)
    UNION ALL SELECT run_date, false, runs FROM staged_scores ANTI JOIN rerun USING (run_date)
    UNION ALL SELECT run_date, false, runs FROM clean_daily_innings SEMI JOIN rerun USING (run_date)
)
SELECT run_date, count(*) FILTER (is_match) AS match_rows, count(*) FILTER (NOT is_match) AS innings_rows,
       coalesce(sum(runs), 0)::BIGINT AS total_runs
FROM stored GROUP BY run_date
