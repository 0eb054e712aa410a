-- Going through text gives the shortest printed value of the rate, which is what gets rounded.
SELECT *,
       CASE WHEN innings_order >= 1 THEN ['1st', '2nd', '3rd', '4th'][innings_order] || ' Innings' END AS innings,
       runs || '/' || wickets AS score,
       CASE WHEN overs > 0 THEN round((runs / overs)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE END AS run_rate
FROM cricket_score
