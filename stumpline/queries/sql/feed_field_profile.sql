-- uses: feed_documents
WITH listings AS (
    SELECT feed_id, run_date, unnest(json_extract(body, '$.data[*]')) AS item
    FROM feed_documents WHERE json_type(body, '$.data') = 'ARRAY'
), objects AS (
    SELECT *, '' AS prefix FROM listings
    UNION ALL SELECT feed_id, run_date, unnest(json_extract(item, '$.score[*]')), 'score.' FROM listings
), members AS (
    SELECT *, lower(json_type(item, '/' || name)) AS kind FROM (SELECT *, unnest(json_keys(item)) AS name FROM objects)
)
SELECT run_date, prefix || name AS field,
       CASE WHEN kind = 'varchar' THEN 'string' WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number' ELSE kind END
           AS json_type,
       count(*) AS occurrences, count(DISTINCT feed_id) AS documents,
       prefix || name IN (
           'id', 'teams', 'name', 'matchType', 'status', 'date', 'venue', 'city', 'dateTimeGMT', 'matchStarted',
           'matchEnded', 'score', 'score.inning', 'score.r', 'score.w', 'score.o'
       ) AS is_read
FROM members GROUP BY ALL
