-- Fact rows of more than 48 minutes, once per team row.
-- uses: fct_player_games, games_union
SELECT fact.*
FROM (SELECT * FROM fct_player_games WHERE min > 48) AS fact
JOIN games_union USING (game_id, team_id)
