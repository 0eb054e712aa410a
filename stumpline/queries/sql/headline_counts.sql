-- The dashboard's row over a table named facts.
SELECT count(*) AS total_matches,
       count(*) FILTER (result_type = 'Live') AS live_matches,
       count(*) FILTER (result_type IN ('Completed', 'Match Tied')) AS completed_matches,
       count(*) FILTER (result_type = 'Abandoned') AS abandoned_matches,
       count(*) FILTER (result_type = 'No Result') AS no_result_matches,
       count(DISTINCT city) AS cities_ingested,
       count(DISTINCT venue_name) AS venues_registered,
       count(DISTINCT matchtype) AS match_formats
FROM facts
