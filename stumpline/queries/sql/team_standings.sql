-- uses: team_results
SELECT *, won / nullif(won + lost + tied, 0) AS win_share,
       rank() OVER (PARTITION BY season, format ORDER BY won DESC)::INT AS standing
FROM (
    SELECT year(match_date)::INT AS season, format, team, count(*) AS played,
           count(*) FILTER (outcome = 'won') AS won, count(*) FILTER (outcome = 'lost') AS lost,
           count(*) FILTER (outcome = 'tied') AS tied, count(*) FILTER (outcome = 'no result') AS no_result
    FROM team_results WHERE match_date IS NOT NULL GROUP BY ALL
)
