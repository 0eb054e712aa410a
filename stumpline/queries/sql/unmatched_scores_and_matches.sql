-- uses: fact_matches
SELECT match_id, 'orphan innings' AS problem, count(*) AS innings_rows, NULL::VARCHAR AS status
FROM cricket_score ANTI JOIN cricket_matches USING (match_id) GROUP BY match_id
UNION ALL
SELECT match_id, 'no innings', 0, status FROM fact_matches ANTI JOIN cricket_score USING (match_id)
WHERE result_type = 'Completed'
