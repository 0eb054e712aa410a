-- uses: sized_matches sized_scores daily_match_winners daily_score_winners
WITH match_versions AS (
    FROM daily_match_winners UNION ALL BY NAME SELECT *, DATE '0001-01-01' AS run_date FROM cricket_matches
), score_versions AS (
    FROM daily_score_winners UNION ALL BY NAME SELECT *, DATE '0001-01-01' AS run_date FROM cricket_score
), versions AS (
    SELECT 'cricket_matches' AS table_name, run_date, json_array(match_id, fetch_date) AS merge_key,
           json_array(team_1, team_2, match_name, matchtype, status, match_date, venue_name, city, datetimegmt,
                      matchstarted, matchended) AS content
    FROM match_versions
    UNION ALL
    SELECT 'cricket_score', run_date, json_array(match_id, innings_order), json_array(team_name, runs, wickets, overs)
    FROM score_versions
), compared AS (
    SELECT table_name, run_date, list(DISTINCT content) AS stored,
           lag(list(DISTINCT content)) OVER (PARTITION BY table_name, merge_key ORDER BY run_date) AS replaced
    FROM versions GROUP BY table_name, merge_key, run_date
), effects AS (
    SELECT table_name, run_date, count(*) AS winners, count(*) FILTER (replaced IS NULL) AS inserted,
           count(*) FILTER (replaced <> stored) AS updated, count(*) FILTER (replaced = stored) AS unchanged
    FROM compared GROUP BY ALL
), loads AS (
    SELECT 'cricket_matches' AS table_name, run_date, count(*) AS rows_read, count(*) FILTER (NOT fits) AS refused
    FROM sized_matches GROUP BY run_date
    UNION ALL
    SELECT 'cricket_score', run_date, count(*), count(*) FILTER (NOT fits) FROM sized_scores GROUP BY run_date
)
SELECT table_name, run_date, rows_read, refused, rows_read - refused - coalesce(winners, 0) AS superseded,
       coalesce(inserted, 0) AS inserted, coalesce(updated, 0) AS updated, coalesce(unchanged, 0) AS unchanged
FROM loads LEFT JOIN effects USING (table_name, run_date)
