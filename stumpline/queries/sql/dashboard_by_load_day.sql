-- uses: statuses=current_matches_by_day read_statuses
SELECT day AS run_date, count(*) AS total_matches,
       count(*) FILTER (settled_as IS NULL AND coalesce(clock::DATE >= day, true)) AS live_matches,
       count(*) FILTER (settled_as IN ('Completed', 'Match Tied')) AS completed_matches,
       count(*) FILTER (settled_as = 'Abandoned') AS abandoned_matches,
       count(*) FILTER (settled_as = 'No Result') AS no_result_matches,
       count(DISTINCT city) AS cities_ingested, count(DISTINCT venue_name) AS venues_registered,
       count(DISTINCT matchtype) AS match_formats
FROM (SELECT *, timezone('Asia/Kolkata', timezone('UTC', datetimegmt)) AS clock FROM read_statuses)
GROUP BY day
