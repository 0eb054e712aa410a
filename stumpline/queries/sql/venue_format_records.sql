-- uses: team_main_innings
SELECT venue_name, city, format,
       row_number() OVER (PARTITION BY venue_name, city, format ORDER BY runs DESC, balls, match_id, team)::INT
           AS place,
       match_id, team, runs, wickets, balls
FROM team_main_innings WHERE venue_name IS NOT NULL QUALIFY place <= 3
