-- uses: stg_matches
SELECT match_id, 'team_1' AS column_name, match_name, status FROM stg_matches WHERE team_1 IS NULL
UNION ALL SELECT match_id, 'team_2', match_name, status FROM stg_matches WHERE team_2 IS NULL
UNION ALL SELECT match_id, 'match_date', match_name, status FROM stg_matches WHERE match_date IS NULL
