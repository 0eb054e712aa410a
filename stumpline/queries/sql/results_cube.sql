-- uses: fact_matches
WITH placed AS (
    SELECT coalesce(g.country, 'Unknown') AS country, coalesce(lower(trim(matchtype, ' ')), 'unknown') AS format,
           coalesce(strftime(match_date, '%Y-%m'), 'undated') AS match_month, result_type, venue_name
    FROM fact_matches f LEFT JOIN city_geo g ON g.city = lower(trim(f.city, ' '))
)
SELECT country, format, match_month, count(*) AS total_matches,
       count(*) FILTER (result_type = 'Live') AS live_matches,
       count(*) FILTER (result_type IN ('Completed', 'Match Tied')) AS completed_matches,
       count(*) FILTER (result_type = 'Abandoned') AS abandoned_matches,
       count(*) FILTER (result_type = 'No Result') AS no_result_matches,
       count(DISTINCT venue_name) AS venues_registered
FROM placed GROUP BY CUBE (country, format, match_month) HAVING count(*) > 0
