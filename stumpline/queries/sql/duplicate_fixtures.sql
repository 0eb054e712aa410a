-- uses: stg_matches
WITH fixtures AS (
    SELECT match_id, venue_name, list_sort([lower(trim(team_1, ' ')), lower(trim(team_2, ' '))]) AS teams,
           match_date + match_time::TIME AS starts_at
    FROM stg_matches WHERE team_1 IS NOT NULL AND team_2 IS NOT NULL AND match_date IS NOT NULL
)
SELECT a.match_id AS match_id_a, b.match_id AS match_id_b,
       abs(date_diff('minute', a.starts_at, b.starts_at))::INT AS minutes_apart,
       coalesce(a.venue_name = b.venue_name, false) AS same_venue
FROM fixtures a JOIN fixtures b ON a.teams = b.teams AND a.match_id < b.match_id
WHERE minutes_apart <= 120
