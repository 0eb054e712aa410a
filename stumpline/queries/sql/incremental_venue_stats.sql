-- uses: earlier=mart_venue_stats later=resume_stopped_refresh
SELECT if(e.matches_played IS NULL, 'insert', 'update') AS change_type, l.*
FROM (FROM later EXCEPT FROM earlier) l
LEFT JOIN earlier e ON e.venue_name IS NOT DISTINCT FROM l.venue_name AND e.city IS NOT DISTINCT FROM l.city
UNION ALL
SELECT 'delete', e.* FROM earlier e
ANTI JOIN later l ON e.venue_name IS NOT DISTINCT FROM l.venue_name AND e.city IS NOT DISTINCT FROM l.city
