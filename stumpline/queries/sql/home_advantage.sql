-- uses: stg_matches team_results
WITH placed AS (
    SELECT r.*, venue_name, city, to_json([venue_name, city])::VARCHAR AS venue
    FROM team_results r JOIN stg_matches USING (match_id) WHERE venue_name IS NOT NULL
), homes AS (
    SELECT team, venue FROM placed GROUP BY team, venue, venue_name, city
    QUALIFY row_number() OVER (PARTITION BY team ORDER BY count(*) DESC, venue_name DESC, city DESC NULLS LAST) = 1
)
SELECT format, count(*) AS matches, count(*) FILTER (w.venue = p.venue) AS home_wins,
       home_wins / matches AS home_win_share
FROM placed p JOIN homes w ON w.team = p.team JOIN homes l ON l.team = p.opponent
WHERE outcome = 'won' AND (w.venue = p.venue) <> (l.venue = p.venue)
GROUP BY format
