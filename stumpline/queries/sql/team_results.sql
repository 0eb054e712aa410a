-- uses: both_sides
SELECT match_id, team, opponent,
       CASE WHEN lower(winner) = team THEN 'won' WHEN lower(winner) = opponent THEN 'lost'
            WHEN result_type = 'Match Tied' THEN 'tied' WHEN result_type IN ('No Result', 'Abandoned') THEN 'no result'
       END AS outcome,
       format, match_date, match_time
FROM both_sides WHERE outcome IS NOT NULL
