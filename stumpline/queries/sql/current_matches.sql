-- uses: compact_match_table
SELECT * FROM compact_match_table
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetch_date DESC NULLS FIRST) = 1
