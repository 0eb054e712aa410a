-- The typed innings of the rows of listed_matches.
WITH entries AS (
    SELECT * EXCLUDE (items), unnest(items) AS entry, generate_subscripts(items, 1)::INT AS batting_order
    FROM (SELECT * EXCLUDE (listing), json_extract(listing, '$.score[*]') AS items FROM listed_matches)
)
SELECT * EXCLUDE (entry),
       entry ->> '$.inning' AS team_name,
       try_cast(trunc(try_cast(entry ->> '$.r' AS DOUBLE)) AS INT) AS runs,
       try_cast(trunc(try_cast(entry ->> '$.w' AS DOUBLE)) AS INT) AS wickets,
       try_cast(entry ->> '$.o' AS DOUBLE) AS overs
FROM entries
