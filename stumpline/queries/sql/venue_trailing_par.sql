-- uses: team_main_innings
SELECT match_id, team, match_date, runs,
       count(*) OVER year_before AS prior_innings, avg(runs) OVER year_before AS par_runs
FROM team_main_innings WHERE venue_name IS NOT NULL AND match_date IS NOT NULL
WINDOW year_before AS (
    PARTITION BY venue_name, city, format ORDER BY match_date
    RANGE BETWEEN INTERVAL 365 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
