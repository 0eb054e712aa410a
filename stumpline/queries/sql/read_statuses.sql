-- The rows of a table named statuses, with what their status and matchended tell of the result.
SELECT *,
       CASE WHEN status ILIKE '% won by %' THEN trim(regexp_replace(status, '(?is) won by .*', ''), ' ')
            ELSE trim(nullif(regexp_extract(status, '([A-Za-z ]+)(?i: won the super over)', 1), ''), ' ')
       END AS winner,
       CASE WHEN status ILIKE '%tie%' OR status ILIKE '%draw%' THEN 'Match Tied'
            WHEN status ILIKE '%no result%' OR status ILIKE '%no-result%' THEN 'No Result'
            WHEN status ILIKE '%abandoned%' THEN 'Abandoned'
            WHEN status ILIKE '%won by%' OR status ILIKE '%won the super over%' OR matchended THEN 'Completed'
       END AS settled_as,
       coalesce(nullif(regexp_extract(status, '(?is)won by.*'), ''),
                CASE WHEN status ILIKE '%won the super over%' THEN 'Won the Super Over' END) AS win_margin
FROM statuses
