-- Games whose fact rows do not cover both sides.
-- uses: fct_player_games
SELECT game_id, count(*) AS sides
FROM (SELECT DISTINCT game_id, home_away FROM fct_player_games)
GROUP BY ALL
HAVING sides <> 2
