-- uses: match_sightings
SELECT * FROM match_sightings WHERE matchended
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at, poll_id) = 1
