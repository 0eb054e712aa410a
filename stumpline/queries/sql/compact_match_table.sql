SELECT * FROM cricket_matches
QUALIFY row_number() OVER (
    PARTITION BY match_id, fetch_date
    ORDER BY team_1 DESC, team_2 DESC, match_name DESC, matchtype DESC, status DESC, match_date DESC,
             venue_name DESC, city DESC, datetimegmt DESC, matchstarted DESC, matchended DESC) = 1
