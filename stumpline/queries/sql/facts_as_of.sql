-- uses: statuses=stg_matches read_statuses
-- The match facts on the day that a table named as_of holds.
SELECT match_id, team_1, team_2, match_name, matchtype, status, winner,
       coalesce(settled_as, if(match_date < (SELECT day FROM as_of), '⚠️ LIVE STATUS OUTDATED', 'Live')) AS result_type,
       win_margin, match_date, match_time, venue_name, city, matchstarted, matchended, fetch_date
FROM read_statuses
