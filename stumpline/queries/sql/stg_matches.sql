-- uses: current_matches
SELECT match_id, team_1, team_2, match_name, matchtype, status,
       clock::DATE AS match_date, strftime(clock, '%H:%M') AS match_time,
       venue_name, city, matchstarted, matchended, fetch_date
FROM (SELECT *, timezone('Asia/Kolkata', timezone('UTC', datetimegmt)) AS clock FROM current_matches)
