-- uses: stg_matches
SELECT match_id, team_name, count(*) AS innings_rows,
       CASE regexp_replace(lower(trim(team_name, ' ')), ' inning \d+$', '')
            WHEN lower(trim(team_1, ' ')) THEN team_1 WHEN lower(trim(team_2, ' ')) THEN team_2
       END AS likely_team
FROM cricket_score JOIN stg_matches USING (match_id)
WHERE (lower(trim(team_name, ' ')) IN (lower(trim(team_1, ' ')), lower(trim(team_2, ' ')))) IS NOT TRUE
GROUP BY ALL
