-- uses: match_sightings
SELECT *, min(fetched_at) OVER (PARTITION BY match_id) AS first_seen_at FROM match_sightings
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC, poll_id DESC) = 1
