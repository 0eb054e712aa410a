-- uses: feed_documents
SELECT * FROM feed_documents
WHERE (body ->> '$.status') IS DISTINCT FROM 'failure' AND NOT json_exists(body, '$.error')
