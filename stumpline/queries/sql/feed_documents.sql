-- Every raw document with its payload as JSON, if that is well-formed.
SELECT feed_id, run_date, CASE WHEN json_valid(payload) THEN payload::JSON END AS body
FROM raw_snapshots
