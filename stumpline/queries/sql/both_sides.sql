-- uses: fact_matches
SELECT *, coalesce(lower(trim(matchtype, ' ')), 'unknown') AS format FROM (
    SELECT *, lower(trim(team_1, ' ')) AS team, lower(trim(team_2, ' ')) AS opponent FROM fact_matches
    UNION ALL SELECT *, lower(trim(team_2, ' ')), lower(trim(team_1, ' ')) FROM fact_matches
)
WHERE team <> opponent
