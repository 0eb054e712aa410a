-- uses: fact_matches
SELECT *, coalesce(lower(trim(matchtype, ' ')), 'unknown') AS format,
       CASE WHEN regexp_matches(lower(win_margin), '^won by \d{1,9} run') THEN 'runs'
            WHEN regexp_matches(lower(win_margin), '^won by \d{1,9} (wkt|wicket)') THEN 'wickets'
            WHEN regexp_matches(lower(win_margin), '^won by an innings and \d{1,9} run') THEN 'innings'
       END AS margin_unit,
       try_cast(regexp_extract(win_margin, '\d+') AS INT) AS margin
FROM fact_matches WHERE margin_unit IS NOT NULL
