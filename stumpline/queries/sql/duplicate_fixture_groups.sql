-- uses: duplicate_fixtures
WITH RECURSIVE links AS (
    SELECT match_id_a AS match_id, match_id_b AS other FROM duplicate_fixtures
    UNION ALL SELECT match_id_b, match_id_a FROM duplicate_fixtures
), reached AS (
    SELECT match_id, other FROM links
    UNION
    SELECT reached.match_id, links.other FROM reached JOIN links ON links.match_id = reached.other
)
SELECT match_id, min(other) AS kept_match_id, count(*) AS listings FROM reached GROUP BY match_id
