-- Per season, how late team rows first arrive and how late their last correction does.
-- uses: latest_deliveries
WITH histories AS (
    SELECT
        regexp_extract(game_id, '^0*(\d+)$', 1) AS game_key,
        team_id AS team_key,
        timezone('UTC', min(received_at))::DATE AS first_date,
        count(DISTINCT delivery_id) AS deliveries
    FROM game_log
    GROUP BY ALL
)
SELECT
    try_cast(substr(latest.season_id::VARCHAR, 2) AS BIGINT) AS season_id,
    count(*) AS team_games,
    count(*) FILTER (first_date - game_date > 2) AS late,
    count(*) FILTER (deliveries > 1) AS corrected,
    avg(first_date - game_date) AS avg_days_to_first,
    max(timezone('UTC', received_at)::DATE - game_date) AS max_days_to_final
FROM latest_deliveries AS latest
JOIN histories ON game_key = game_id AND team_key IS NOT DISTINCT FROM team_id
GROUP BY 1
