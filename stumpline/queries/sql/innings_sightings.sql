-- uses: listed_matches=last_listings listed_innings
SELECT poll_id, fetched_at, match_id, batting_order, team_name, runs, wickets, overs,
       CASE WHEN overs >= 0 THEN (6 * floor(overs) + split_part(overs::VARCHAR, '.', 2)[1]::INT)::INT END AS balls
FROM listed_innings
