-- uses: match_sightings innings_sightings
WITH totals AS (
    SELECT poll_id, match_id, sum(runs) AS runs FROM innings_sightings GROUP BY ALL
), states AS (
    SELECT *, coalesce(runs, 0)::BIGINT AS total_runs FROM match_sightings LEFT JOIN totals USING (poll_id, match_id)
), marked AS (
    SELECT *, status IS DISTINCT FROM lag(status) OVER in_turn
              OR total_runs IS DISTINCT FROM lag(total_runs) OVER in_turn AS is_new
    FROM states WINDOW in_turn AS (PARTITION BY match_id ORDER BY fetched_at, poll_id)
), latest AS (
    SELECT *, max(fetched_at) FILTER (is_new) OVER (PARTITION BY match_id) AS unchanged_since FROM marked
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC, poll_id DESC) = 1
)
SELECT match_id, status, total_runs, unchanged_since, fetched_at AS last_seen_at FROM latest
WHERE fetched_at >= unchanged_since + INTERVAL 2 HOUR AND matchstarted AND matchended IS NOT TRUE
      AND coalesce(status NOT ILIKE '%stumps%', true)
