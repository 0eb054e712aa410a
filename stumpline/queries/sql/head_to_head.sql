-- uses: team_results
SELECT team AS team_a, opponent AS team_b, count(*) AS meetings, count(*) FILTER (outcome = 'won') AS a_wins,
       count(*) FILTER (outcome = 'lost') AS b_wins, count(*) FILTER (outcome IN ('tied', 'no result')) AS undecided,
       max(match_date) AS last_date,
       last(CASE outcome WHEN 'won' THEN team WHEN 'lost' THEN opponent END ORDER BY match_date, match_time, match_id)
           FILTER (match_date IS NOT NULL) AS last_winner
FROM team_results WHERE team < opponent GROUP BY team, opponent
