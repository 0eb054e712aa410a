-- uses: checked_polls
WITH polls AS (
    SELECT *, is_valid AND coalesce(json_type(body, '$.data') = 'ARRAY', false) AS is_usable FROM checked_polls
), gaps AS (
    SELECT * EXCLUDE (payload, body),
           lag(fetched_at) OVER (PARTITION BY feed_id, run_date, is_usable ORDER BY fetched_at) AS previous_at
    FROM polls
)
SELECT feed_id, run_date, count(*) AS polls, count(*) FILTER (NOT is_valid) AS rejected,
       count(*) FILTER (is_valid AND NOT is_usable) AS without_data, count(*) FILTER (is_usable) AS usable,
       count(*) FILTER (arrived_at > fetched_at + INTERVAL 30 MINUTE) AS late_polls,
       max(fetched_at) FILTER (is_usable) AS last_usable_at,
       max((epoch_us(fetched_at) - epoch_us(previous_at)) // 1000000) FILTER (is_usable) AS longest_gap_seconds
FROM gaps GROUP BY feed_id, run_date
