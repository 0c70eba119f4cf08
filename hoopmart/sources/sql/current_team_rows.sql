-- The rows of the latest readable response per league, season and season type.
-- uses: readable_game_logs, fetched_team_rows
SELECT * EXCLUDE (response_id)
FROM fetched_team_rows
WHERE response_id IN (
    SELECT last(response_id ORDER BY fetched_at, response_id)
    FROM readable_game_logs
    GROUP BY league, season, season_type
)
