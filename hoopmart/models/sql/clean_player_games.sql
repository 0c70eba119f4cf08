-- One believable fact row per game and player.
-- uses: fct_player_games
SELECT *
FROM (SELECT DISTINCT * FROM fct_player_games)
WHERE player_id IS NOT NULL
    AND season_id IS NOT NULL
    AND game_date IS NOT NULL
    AND pts BETWEEN 0 AND 100
    AND coalesce(min, 0) BETWEEN 0 AND 60
    AND coalesce(reb, 0) BETWEEN 0 AND 50
    AND coalesce(ast, 0) BETWEEN 0 AND 30
QUALIFY count(*) OVER (PARTITION BY game_id, player_id) = 1
