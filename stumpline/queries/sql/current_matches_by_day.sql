-- uses: compact_match_table daily_match_winners
SELECT days.run_date AS day, versions.*
FROM (SELECT DISTINCT run_date FROM staged_matches) days
JOIN (
    FROM daily_match_winners UNION ALL BY NAME SELECT *, DATE '0001-01-01' AS run_date FROM compact_match_table
) versions ON versions.run_date <= days.run_date
QUALIFY row_number() OVER (PARTITION BY day, match_id ORDER BY fetch_date DESC NULLS FIRST, versions.run_date DESC) = 1
