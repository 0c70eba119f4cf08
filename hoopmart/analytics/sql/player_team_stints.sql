-- Each unbroken run of a player's games for one team.
-- uses: clean_player_games
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY player_id ORDER BY game_date, game_id) AS game_no,
        row_number() OVER (PARTITION BY player_id, team_id ORDER BY game_date, game_id) AS for_team
    FROM clean_player_games
)
SELECT
    player_id,
    row_number() OVER in_order AS stint_no,
    team_id,
    lag(team_id) OVER in_order AS previous_team_id,
    min(game_date) AS first_date,
    max(game_date) AS last_date,
    count(*) AS games,
    sum(pts) AS points
FROM numbered
GROUP BY player_id, team_id, game_no - for_team
WINDOW in_order AS (PARTITION BY player_id ORDER BY min(game_no))
