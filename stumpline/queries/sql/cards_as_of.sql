-- uses: facts_as_of scored_innings
WITH by_label AS (
    SELECT match_id, lower(trim(team_name, ' ')) AS label,
           max(score) AS score, max(overs) AS overs, max(run_rate) AS rate
    FROM scored_innings GROUP BY ALL
), progress AS (
    SELECT match_id, first(overs ORDER BY innings_order DESC, overs DESC) AS overs
    FROM scored_innings WHERE innings IS NOT NULL AND overs IS NOT NULL GROUP BY ALL
)
SELECT f.*,
       a.score AS team_1_score, a.overs AS team_1_overs, a.rate AS team_1_run_rate,
       b.score AS team_2_score, b.overs AS team_2_overs, b.rate AS team_2_run_rate,
       p.overs AS current_overs
FROM facts_as_of f
LEFT JOIN by_label a ON a.match_id = f.match_id AND a.label = lower(trim(f.team_1, ' '))
LEFT JOIN by_label b ON b.match_id = f.match_id AND b.label = lower(trim(f.team_2, ' '))
LEFT JOIN progress p ON p.match_id = f.match_id
