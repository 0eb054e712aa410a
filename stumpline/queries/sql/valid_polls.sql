-- uses: checked_polls
SELECT poll_id, feed_id, fetched_at, body FROM checked_polls WHERE is_valid
