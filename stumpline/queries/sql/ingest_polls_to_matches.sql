-- uses: responses=valid_polls staged_matches=listed_matches sized_matches
SELECT * EXCLUDE (poll_id, feed_id, fetched_at, listing, position, fits) FROM sized_matches WHERE fits
QUALIFY row_number() OVER (PARTITION BY match_id, fetch_date ORDER BY fetched_at DESC, poll_id DESC, position DESC) = 1
UNION ALL
SELECT b.* FROM main.cricket_matches b
ANTI JOIN (FROM sized_matches WHERE fits) w
    ON b.match_id = w.match_id AND b.fetch_date IS NOT DISTINCT FROM w.fetch_date
