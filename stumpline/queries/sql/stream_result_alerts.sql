-- uses: statuses=first_ended_sightings read_statuses
SELECT match_id, fetched_at AS ended_seen_at, status, winner, settled_as AS result_type FROM read_statuses
