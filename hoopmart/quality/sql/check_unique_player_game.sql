-- Players, identified or not, with several fact rows in one game.
-- uses: fct_player_games
SELECT game_id, player_id, count(*) AS row_count
FROM fct_player_games
GROUP BY ALL
HAVING row_count > 1
