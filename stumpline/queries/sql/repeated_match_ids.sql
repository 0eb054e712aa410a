SELECT match_id, count(*) AS row_count, count(DISTINCT whole) AS versions, count(DISTINCT fetch_date) AS fetch_dates,
       count(*) FILTER (fetch_date IS NULL) AS undated_rows
FROM cricket_matches whole GROUP BY match_id HAVING count(*) > 1
