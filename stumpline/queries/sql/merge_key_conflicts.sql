SELECT 'staged_matches' AS table_name, run_date, match_id, coalesce(fetch_date::VARCHAR, 'none') AS key_value,
       count(*) AS row_count, count(DISTINCT whole) AS versions
FROM staged_matches whole GROUP BY run_date, match_id, fetch_date HAVING versions > 1
UNION ALL
SELECT 'staged_scores', run_date, match_id, innings_order::VARCHAR, count(*), count(DISTINCT whole) AS versions
FROM staged_scores whole GROUP BY run_date, match_id, innings_order HAVING versions > 1
