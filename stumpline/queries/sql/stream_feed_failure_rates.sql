-- uses: checked_polls
WITH halves AS (SELECT time_bucket(INTERVAL 30 MINUTE, fetched_at) AS half_hour, is_valid FROM checked_polls)
SELECT half_hour AS window_start, count(*) AS polls, count(*) FILTER (NOT is_valid) AS rejected,
       rejected / polls AS failure_share
FROM (FROM halves UNION ALL SELECT half_hour - INTERVAL 30 MINUTE, is_valid FROM halves) GROUP BY half_hour
