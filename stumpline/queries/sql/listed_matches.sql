-- The typed matches in a table named responses, which has a JSON column named body.
WITH listings AS (
    SELECT * EXCLUDE (body, items), unnest(items) AS listing, generate_subscripts(items, 1) AS position
    FROM (SELECT *, json_extract(body, '$.data[*]') AS items FROM responses WHERE json_type(body, '$.data') = 'ARRAY')
)
SELECT *,
       listing ->> '$.id' AS match_id,
       listing ->> '$.teams[0]' AS team_1,
       listing ->> '$.teams[1]' AS team_2,
       listing ->> '$.name' AS match_name,
       listing ->> '$.matchType' AS matchtype,
       listing ->> '$.status' AS status,
       try_strptime(listing ->> '$.date', '%Y-%m-%d')::DATE AS match_date,
       listing ->> '$.venue' AS venue_name,
       listing ->> '$.city' AS city,
       CASE WHEN regexp_matches(listing ->> '$.dateTimeGMT', '[-+]\d\d:\d\d$')
            THEN make_timestamp(epoch_us(try_cast(listing ->> '$.dateTimeGMT' AS TIMESTAMPTZ)))
            ELSE try_cast(listing ->> '$.dateTimeGMT' AS TIMESTAMP)
       END AS datetimegmt,
       CASE listing ->> '$.matchStarted' WHEN 'true' THEN true WHEN 'false' THEN false END AS matchstarted,
       CASE listing ->> '$.matchEnded' WHEN 'true' THEN true WHEN 'false' THEN false END AS matchended,
       datetimegmt::DATE AS fetch_date
FROM listings
WHERE (listing ->> '$.id') IS NOT NULL
