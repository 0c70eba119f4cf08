-- Games, averages and 30-point games per season and player.
-- uses: played_lines
SELECT
    season_id,
    player_id,
    count(DISTINCT game_id) AS games_played,
    avg(pts) AS avg_points,
    avg(reb) AS avg_rebounds,
    avg(ast) AS avg_assists,
    count(*) FILTER (pts >= 30) AS games_30_plus
FROM played_lines
GROUP BY ALL
