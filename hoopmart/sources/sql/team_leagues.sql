-- Each team's games and dates in every league whose current responses list it.
-- uses: readable_game_logs, fetched_team_rows
WITH latest AS (
    SELECT league, last(response_id ORDER BY fetched_at, response_id) AS response_id
    FROM readable_game_logs
    GROUP BY league, season, season_type
)
SELECT
    team_id,
    league,
    count(DISTINCT game_id) AS games,
    min(game_date) AS first_date,
    max(game_date) AS last_date,
    count(*) OVER (PARTITION BY team_id) AS leagues
FROM fetched_team_rows
JOIN latest USING (response_id)
WHERE team_id IS NOT NULL
GROUP BY team_id, league
