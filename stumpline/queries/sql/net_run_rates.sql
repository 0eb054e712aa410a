-- uses: team_results team_main_innings
WITH charged AS (
    SELECT *, if(wickets >= 10, CASE format WHEN 't10' THEN 60 WHEN 't20' THEN 120 ELSE 300 END, balls) AS charge
    FROM team_main_innings WHERE match_date IS NOT NULL AND format IN ('t10', 't20', 'odi')
)
SELECT year(own.match_date)::INT AS season, own.format, own.team, count(*) AS matches,
       sum(own.runs)::BIGINT AS runs_for, sum(own.charge)::BIGINT AS balls_faced,
       sum(other.runs)::BIGINT AS runs_against, sum(other.charge)::BIGINT AS balls_bowled,
       6 * runs_for / nullif(balls_faced, 0) - 6 * runs_against / nullif(balls_bowled, 0) AS net_run_rate
FROM charged own JOIN charged other ON other.match_id = own.match_id AND other.team = own.opponent
WHERE own.match_id IN (SELECT match_id FROM team_results WHERE outcome <> 'no result')
GROUP BY season, own.format, own.team
