-- uses: fact_matches
SELECT match_id, 'false tie' AS problem, team_1, team_2, status, winner FROM fact_matches
WHERE result_type = 'Match Tied'
      AND NOT list_has_any(regexp_extract_all(lower(status), '[a-z]+'), ['tie', 'tied', 'draw', 'drawn'])
UNION ALL
SELECT match_id, 'stray winner', team_1, team_2, status, winner FROM fact_matches
WHERE lower(winner) <> lower(trim(team_1, ' ')) AND lower(winner) <> lower(trim(team_2, ' '))
