-- Every distinct poll with its payload as JSON and its verdict.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body
    FROM (SELECT DISTINCT * FROM feed_polls)
), tested AS (
    SELECT *,
           coalesce(json_type(body) = 'OBJECT', false) AS is_object,
           coalesce((body ->> '$.status') = 'failure', false) OR json_exists(body, '$.error') AS has_failed
    FROM parsed
)
SELECT poll_id, feed_id, fetched_at, arrived_at, payload, body,
       (fetched_at + INTERVAL 330 MINUTE)::DATE AS run_date,
       is_object AND NOT has_failed AS is_valid,
       CASE WHEN NOT is_object THEN 'malformed JSON'
            WHEN has_failed THEN coalesce(nullif(body ->> '$.reason', ''), nullif(body ->> '$.error', ''),
                                          'Unknown feed error')
       END AS reason
FROM tested
