-- uses: sized_matches sized_scores
SELECT 'cricket_matches' AS table_name, count(*) AS rows_read, count(*) FILTER (NOT fits) AS rows_refused,
       count(DISTINCT (match_id, fetch_date)) FILTER (fits) AS rows_stored,
       count(DISTINCT match_id) FILTER (fits) AS matches_stored
FROM sized_matches
UNION ALL
SELECT 'cricket_score', count(*), count(*) FILTER (NOT fits),
       count(DISTINCT (match_id, innings_order)) FILTER (fits), count(DISTINCT match_id) FILTER (fits)
FROM sized_scores
