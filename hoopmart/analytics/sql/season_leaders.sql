-- Each season's top ten per metric, among players with five games or more.
-- uses: fct_player_season
SELECT
    season_id,
    metric,
    player_id,
    (SELECT min(full_name) FROM players WHERE id = player_id) AS player_name,
    rank() OVER (PARTITION BY season_id, metric ORDER BY per_game DESC) AS place,
    per_game,
    games_played
FROM (
    UNPIVOT fct_player_season
    ON avg_points AS points, avg_rebounds AS rebounds, avg_assists AS assists
    INTO NAME metric VALUE per_game
)
WHERE season_id IS NOT NULL AND player_id IS NOT NULL AND games_played >= 5
QUALIFY place <= 10
