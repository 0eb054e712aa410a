-- uses: responses=feed_documents listed_matches listed_innings
SELECT feed_id, run_date, match_id,
       row_number() OVER (
           PARTITION BY feed_id, run_date, match_id ORDER BY team_name NULLS FIRST, position, batting_order
       )::INT AS innings_order,
       team_name, runs, wickets, overs
FROM listed_innings
