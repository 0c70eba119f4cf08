-- Team games whose players' points are more than 5 off the team's.
-- uses: fct_player_games, games_union
WITH totals AS (
    SELECT game_id, team_id, sum(pts) AS player_points, avg(points) AS team_points
    FROM fct_player_games
    JOIN games_union USING (game_id, team_id)
    GROUP BY ALL
)
SELECT game_id, team_id, abs(player_points - team_points) AS diff FROM totals WHERE diff > 5
