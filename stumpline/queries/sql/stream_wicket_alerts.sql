-- uses: innings_sightings
SELECT match_id, batting_order, wicket_no::INT AS wicket_no, fetched_at AS seen_at, runs, overs
FROM innings_sightings JOIN generate_series(1, 10) AS numbers (wicket_no) ON wickets >= wicket_no
QUALIFY row_number() OVER (PARTITION BY match_id, batting_order, wicket_no ORDER BY fetched_at, poll_id) = 1
