-- uses: statuses=stg_matches read_statuses
WITH spelt AS (
    SELECT *, [nullif(lower(trim(regexp_replace(part, '[\s\v\pZ]+', ' ', 'g'), ' ')), '')
               FOR part IN [status, team_1, team_2]] AS parts
    FROM read_statuses
), named AS (
    SELECT *, [coalesce('(^|[^\pL\pN])\Q' || side || '\E($|[^\pL\pN])', '(\b)(\B)')
               FOR side IN if(length(parts[2]) >= length(parts[3]), parts[2:3], [parts[3], parts[2]])] AS sides
    FROM spelt
)
SELECT (parts[1]).regexp_replace(sides[1], '\1TEAM\2', 'g').regexp_replace(sides[2], '\1TEAM\2', 'g')
           .regexp_replace('^((?:[^(]*\()?)[^()]+(?:\([^()]*\))?( (?:won|opt to|needs?) )', '\1TEAM\2')
           .regexp_replace('\d+', 'N', 'g') AS phrase,
       CASE WHEN settled_as <> 'Completed' OR win_margin IS NOT NULL THEN settled_as ELSE 'open' END AS read_as,
       count(*) AS matches, count(*) FILTER (matchended) AS flagged_ended,
       min(match_date) AS first_match_date, max(match_date) AS last_match_date
FROM named GROUP BY ALL
