-- uses: counted_margins team_main_innings
SELECT m.venue_name, m.city, m.format,
       count(*) FILTER (margin_unit = 'runs') AS defended, count(*) FILTER (margin_unit = 'wickets') AS chased,
       chased / (defended + chased) AS chase_share,
       max(runs) FILTER (margin_unit = 'wickets') AS highest_chase,
       min(runs) FILTER (margin_unit = 'runs') AS lowest_defended
FROM counted_margins m LEFT JOIN team_main_innings i ON i.match_id = m.match_id AND i.team = lower(m.winner)
WHERE m.venue_name IS NOT NULL AND m.format IN ('t10', 't20', 'odi') AND margin_unit <> 'innings'
GROUP BY m.venue_name, m.city, m.format
