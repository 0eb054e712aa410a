-- uses: fact_matches team_main_innings
SELECT f.match_id, w.team AS winner,
       try_cast(regexp_extract(lower(trim(win_margin, ' ')), '^won by (\d{1,9}) runs?$', 1) AS INT) AS stated_margin,
       w.runs AS winner_runs, l.runs AS loser_runs
FROM fact_matches f
JOIN team_main_innings w ON w.match_id = f.match_id AND w.team = lower(f.winner)
JOIN team_main_innings l ON l.match_id = f.match_id AND l.team = w.opponent
WHERE w.format IN ('t10', 't20', 'odi') AND w.runs - l.runs <> stated_margin
