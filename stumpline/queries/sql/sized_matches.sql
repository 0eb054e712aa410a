-- The rows of staged_matches, and whether each keeps to the text limits.
SELECT *,
       coalesce(greatest(length(match_id), length(team_1), length(team_2), length(city)), 0) <= 100
       AND coalesce(greatest(length(match_name), length(status), length(venue_name)), 0) <= 255
       AND coalesce(length(matchtype), 0) <= 50 AS fits
FROM staged_matches
