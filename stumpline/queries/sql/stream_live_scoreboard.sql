-- uses: last_sightings innings_sightings
SELECT match_id, m.fetched_at AS updated_at, status, matchended, coalesce(batting_order, 0) AS innings_count,
       team_name AS batting_team, runs, wickets, overs
FROM last_sightings m LEFT JOIN innings_sightings USING (poll_id, match_id)
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY batting_order DESC) = 1
