-- uses: match_sightings innings_sightings
WITH chases AS (
    SELECT poll_id, match_id,
           first(runs ORDER BY batting_order) AS set_runs, last(runs ORDER BY batting_order) AS scored,
           last(wickets ORDER BY batting_order) AS lost, last(balls ORDER BY batting_order) AS faced
    FROM innings_sightings GROUP BY ALL HAVING count(*) = 2
)
SELECT poll_id, match_id, fetched_at, lower(trim(matchtype, ' ')) AS format, set_runs + 1 AS target,
       target - scored AS runs_needed,
       CASE format WHEN 't10' THEN 60 WHEN 't20' THEN 120 WHEN 'odi' THEN 300 END - faced AS balls_left,
       10 - lost AS wickets_left, 6 * runs_needed / balls_left AS required_rate
FROM match_sightings JOIN chases USING (poll_id, match_id)
WHERE matchended IS NOT TRUE AND set_runs >= 0 AND scored >= 0
      AND runs_needed > 0 AND balls_left > 0 AND wickets_left > 0
