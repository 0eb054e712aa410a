-- uses: current_matches
SELECT clock::DATE AS local_date, count(*) AS matches, min(strftime(clock, '%H:%M')) AS first_start,
       max(strftime(clock, '%H:%M')) AS last_start, count(DISTINCT venue_name) AS venues
FROM (SELECT venue_name, timezone('Australia/Melbourne', timezone('UTC', datetimegmt)) AS clock FROM current_matches)
WHERE clock IS NOT NULL GROUP BY ALL
