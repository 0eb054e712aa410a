WITH texts AS (
    SELECT 'staged_matches' AS table_name, run_date, id, column_name, content
    FROM (SELECT *, match_id AS id FROM staged_matches)
    UNPIVOT (content FOR column_name IN (match_id, team_1, team_2, match_name, matchtype, status, venue_name, city))
    UNION ALL
    SELECT 'staged_scores', run_date, id, column_name, content
    FROM (SELECT *, match_id AS id FROM staged_scores) UNPIVOT (content FOR column_name IN (match_id, team_name))
)
SELECT table_name, run_date, id AS match_id, column_name,
       CASE WHEN column_name = 'matchtype' THEN 50
            WHEN column_name IN ('match_name', 'status', 'venue_name') THEN 255 ELSE 100 END AS max_length,
       max(length(content))::INT AS longest, count(*) AS bad_rows
FROM texts WHERE length(content) > max_length GROUP BY ALL
