-- uses: stg_matches
SELECT coalesce(lower(trim(city, ' ')), '') AS city_key, count(*) AS matches, count(DISTINCT venue_name) AS venues,
       count(DISTINCT city) AS spellings, max(match_date) AS last_match_date
FROM stg_matches WHERE city_key NOT IN (SELECT city FROM city_geo) GROUP BY ALL
