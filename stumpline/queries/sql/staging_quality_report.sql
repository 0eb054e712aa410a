-- uses: stg_matches
SELECT *, failures = 0 AS passed FROM (
    SELECT 'unique' AS check_name, 'match_id' AS column_name, count(match_id) AS failures
    FROM (SELECT match_id FROM stg_matches GROUP BY match_id HAVING count(*) > 1)
    UNION ALL SELECT 'not_null', 'match_id', count(*) FROM stg_matches WHERE match_id IS NULL
    UNION ALL SELECT 'not_null', 'team_1', count(*) FROM stg_matches WHERE team_1 IS NULL
    UNION ALL SELECT 'not_null', 'team_2', count(*) FROM stg_matches WHERE team_2 IS NULL
    UNION ALL SELECT 'not_null', 'match_date', count(*) FROM stg_matches WHERE match_date IS NULL
)
