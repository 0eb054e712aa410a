-- uses: counted_margins team_main_innings
SELECT m.venue_name, m.city, m.format, count(*) AS matches,
       avg(if(margin_unit = 'runs', w.runs, l.runs)) AS avg_batting_first,
       avg(if(margin_unit = 'runs', l.runs, w.runs)) AS avg_batting_second
FROM counted_margins m
JOIN team_main_innings w ON w.match_id = m.match_id AND w.team = lower(m.winner)
JOIN team_main_innings l ON l.match_id = m.match_id AND l.team = w.opponent
WHERE m.venue_name IS NOT NULL AND m.format IN ('t10', 't20', 'odi') AND margin_unit <> 'innings'
GROUP BY m.venue_name, m.city, m.format
