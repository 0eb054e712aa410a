-- uses: checked_polls
SELECT poll_id, feed_id, is_valid, reason,
       if(is_valid AND json_type(body, '$.data') = 'ARRAY', json_array_length(body, '$.data')::INT, NULL) AS listed
FROM checked_polls
