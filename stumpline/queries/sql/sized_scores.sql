-- The rows of staged_scores, and whether each keeps to the text limits.
SELECT *, greatest(length(match_id), length(team_name)) <= 100 AS fits FROM staged_scores
