-- uses: stg_matches scored_innings
WITH innings AS (
    SELECT *, try_cast(regexp_extract(score, '^\d+') AS INT) AS shown
    FROM stg_matches LEFT JOIN scored_innings USING (match_id)
), venues AS (
    SELECT venue_name, city, count(DISTINCT match_id) AS played,
           avg(shown) FILTER (innings_order = 1) AS first_mean,
           avg(shown) FILTER (innings_order = 2) AS second_mean,
           first({'score': score, 'team': team_name} ORDER BY shown DESC, overs, team_name, score)
               FILTER (score IS NOT NULL AND venue_name IS NOT NULL AND city IS NOT NULL) AS best
    FROM innings GROUP BY venue_name, city
)
SELECT venue_name, v.city, played AS matches_played,
       coalesce(round(first_mean), 0)::BIGINT AS avg_innings_1_score,
       coalesce(round(second_mean), 0)::BIGINT AS avg_innings_2_score,
       coalesce(best.score, 'N/A') AS highest_score, coalesce(best.team, 'N/A') AS highest_scorer_team,
       coalesce(country, 'Unknown') AS country, coalesce(flag_code, 'un') AS flag_code,
       coalesce(latitude, 0) AS latitude, coalesce(longitude, 0) AS longitude,
       if(contains(lower(venue_name), venue_word), word_map_x, coalesce(g.map_x, 250)) AS map_x,
       if(contains(lower(venue_name), venue_word), word_map_y, coalesce(g.map_y, 150)) AS map_y
FROM venues v LEFT JOIN city_geo g ON g.city = lower(trim(v.city, ' '))
