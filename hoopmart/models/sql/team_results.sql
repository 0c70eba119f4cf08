-- Each game result from both teams' point of view.
-- uses: game_results
SELECT
    game_id,
    season_id,
    game_date,
    if(at_home, home_team_id, away_team_id) AS team_id,
    if(at_home, away_team_id, home_team_id) AS opponent_id,
    if(at_home, 'HOME', 'AWAY') AS home_away,
    if(at_home, home_points, away_points) AS points,
    if(at_home, 1, -1) * (home_points - away_points) AS margin,
    margin > 0 AS won
FROM (SELECT *, unnest([false, true]) AS at_home FROM game_results)
