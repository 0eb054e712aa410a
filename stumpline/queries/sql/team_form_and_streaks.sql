-- uses: team_results
SELECT team, length(letters) AS played, right(letters, 5) AS form,
       coalesce(length(list_max(regexp_extract_all(letters, 'W+'))), 0)::INT AS longest_streak,
       length(regexp_extract(letters, 'W*$'))::INT AS current_streak
FROM (
    SELECT team, string_agg(upper(outcome[1]), '' ORDER BY match_date, match_time, match_id) AS letters
    FROM team_results WHERE match_date IS NOT NULL GROUP BY team
)
