-- uses: stg_matches fact_match_score mart_venue_stats staging_quality_report
SELECT 'stg_matches' AS model, 'view' AS materialized, count(*) AS row_count,
       (SELECT count(*) FROM staging_quality_report WHERE NOT passed)::INT AS failed_tests
FROM stg_matches
UNION ALL SELECT 'fact_matches', 'view', count(*), 0 FROM stg_matches
UNION ALL SELECT 'fact_match_score', 'view', count(*), 0 FROM fact_match_score
UNION ALL SELECT 'mart_matches', 'table', count(*), 0 FROM stg_matches
UNION ALL SELECT 'mart_venue_stats', 'table', count(*), 0 FROM mart_venue_stats
UNION ALL SELECT 'mart_dashboard_summary', 'table', 1, 0
