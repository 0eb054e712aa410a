-- uses: innings_sightings
SELECT match_id, batting_order,
       row_number() OVER (PARTITION BY match_id ORDER BY team_name NULLS FIRST, batting_order)::INT AS innings_order,
       team_name, runs
FROM (FROM innings_sightings QUALIFY rank() OVER (PARTITION BY match_id ORDER BY fetched_at DESC, poll_id DESC) = 1)
QUALIFY innings_order <> batting_order
