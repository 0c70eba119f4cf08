-- Fact rows whose player or team is not listed.
-- uses: fct_player_games
SELECT 'player_id' AS column_name, game_id, player_id, team_id
FROM fct_player_games ANTI JOIN players ON id = player_id
WHERE player_id IS NOT NULL
UNION ALL
SELECT 'team_id', game_id, player_id, team_id
FROM fct_player_games ANTI JOIN teams ON id = team_id
WHERE team_id IS NOT NULL
