-- uses: match_sightings statuses=last_sightings read_statuses
WITH tosses AS (
    SELECT match_id, coalesce(lower(trim(matchtype, ' ')), 'unknown') AS format,
           if(status ILIKE '%bat', 'bat', 'bowl') AS decision,
           trim(regexp_replace(lower(status), ' opt to (bat|bowl)$', ''), ' ') AS toss_winner
    FROM match_sightings WHERE status ILIKE '% opt to bat' OR status ILIKE '% opt to bowl'
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at, poll_id) = 1
)
SELECT format, decision, count(*) AS matches, count(*) FILTER (winner <> '') AS decided,
       count(*) FILTER (winner <> '' AND lower(winner) = toss_winner) AS toss_winner_won,
       toss_winner_won / nullif(decided, 0) AS win_share
FROM tosses JOIN read_statuses USING (match_id) GROUP BY format, decision
