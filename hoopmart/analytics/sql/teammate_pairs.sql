-- Games, wins and combined points of each two teammates in a season.
-- uses: clean_player_games, game_results
SELECT
    a.season_id,
    team_id,
    a.player_id AS player_a,
    b.player_id AS player_b,
    count(*) AS games,
    count(*) FILTER (winner_id = team_id) AS wins,
    avg(a.pts + b.pts) AS avg_combined_points
FROM clean_player_games AS a
JOIN clean_player_games AS b USING (game_id, team_id, season_id)
LEFT JOIN game_results USING (game_id)
WHERE a.player_id < b.player_id
GROUP BY ALL
