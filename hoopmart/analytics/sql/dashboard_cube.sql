-- Scoring figures for each subset of season, team and side.
-- uses: fct_player_games
SELECT
    grouping(season_id, team_id, home_away) AS grain,
    season_id,
    team_id,
    home_away,
    count(*) AS line_count,
    count(DISTINCT game_id) AS games,
    count(DISTINCT player_id) AS players,
    sum(pts) AS total_points,
    avg(pts) AS avg_points,
    sum(is_30_plus)::BIGINT AS games_30_plus
FROM fct_player_games
GROUP BY CUBE (season_id, team_id, home_away)
HAVING line_count > 0
