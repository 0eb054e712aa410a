-- uses: both_sides
SELECT m.match_id, team, opponent, format, match_date, venue_name, city, runs, wickets,
       (6 * floor(overs) + split_part(overs::VARCHAR, '.', 2)[1]::INT)::INT AS balls
FROM both_sides m
JOIN cricket_score s
    ON s.match_id = m.match_id AND regexp_replace(lower(trim(team_name, ' ')), ' inning \d+$', '') = team
WHERE runs >= 0 AND wickets >= 0 AND overs >= 0
QUALIFY row_number() OVER (PARTITION BY m.match_id, team ORDER BY balls DESC, runs DESC, wickets DESC) = 1
