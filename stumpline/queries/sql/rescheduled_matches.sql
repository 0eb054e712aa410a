SELECT *, trunc((epoch_us(new_start) - epoch_us(old_start)) / 60e6)::BIGINT AS shift_minutes,
       new_start::DATE < old_start::DATE AS leaves_stale_row
FROM (
    SELECT match_id, run_date, lag(max(datetimegmt)) OVER (PARTITION BY match_id ORDER BY run_date) AS old_start,
           max(datetimegmt) AS new_start
    FROM staged_matches WHERE datetimegmt IS NOT NULL GROUP BY match_id, run_date
)
WHERE old_start <> new_start
