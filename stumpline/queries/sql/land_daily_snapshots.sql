-- uses: checked_polls
SELECT feed_id, run_date, poll_id, fetched_at, payload FROM checked_polls WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY feed_id, run_date ORDER BY fetched_at DESC, poll_id DESC) = 1
