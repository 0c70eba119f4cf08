-- Fact figures outside their ranges.
-- uses: fct_player_games
SELECT column_name, game_id, player_id, team_id, observed
FROM (UNPIVOT fct_player_games ON pts, min, reb, ast INTO NAME column_name VALUE observed)
WHERE observed NOT BETWEEN 0 AND MAP {'pts': 100, 'min': 60, 'reb': 50, 'ast': 30}[column_name]
