-- uses: checked_polls
WITH counted AS (
    SELECT feed_id, poll_id, fetched_at, reason, is_valid,
           sum(is_valid::INT) OVER (PARTITION BY feed_id ORDER BY fetched_at DESC, poll_id DESC) AS valid_ahead
    FROM checked_polls
)
SELECT feed_id, first(poll_id ORDER BY fetched_at, poll_id) AS first_poll_id, min(fetched_at) AS started_at,
       first(reason ORDER BY fetched_at, poll_id) AS reason, count(*) FILTER (NOT is_valid) AS failed_polls,
       max(fetched_at) FILTER (is_valid) AS recovered_at
FROM counted GROUP BY feed_id, valid_ahead HAVING failed_polls >= 2
