-- Running and recent points after each of a player's games.
-- uses: clean_player_games
SELECT
    game_id,
    player_id,
    season_id,
    game_date,
    pts,
    row_number() OVER in_order AS game_no,
    sum(pts) OVER in_order AS season_points,
    avg(pts) OVER (in_order ROWS 4 PRECEDING) AS avg_last_5,
    avg(pts) OVER (by_date RANGE INTERVAL 13 DAYS PRECEDING) AS avg_last_14_days
FROM clean_player_games
WINDOW
    in_order AS (PARTITION BY season_id, player_id ORDER BY game_date, game_id),
    by_date AS (PARTITION BY season_id, player_id ORDER BY game_date)
