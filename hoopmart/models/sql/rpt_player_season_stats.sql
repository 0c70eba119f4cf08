-- Totals and averages per season, player and team, over every combination of matching rows.
-- uses: played_lines, games_union
SELECT
    seasons.season_label AS season,
    player_id,
    players.full_name AS player_name,
    team_id,
    teams.full_name AS team_name,
    sum(COLUMNS('^(points|rebounds|assists)$')) AS 'total_\1',
    avg(COLUMNS('^(points|rebounds|assists)$')) AS 'avg_\1',
    count(DISTINCT game_id) AS games_played
FROM (SELECT game_id, player_id, team_id, pts, reb, ast FROM played_lines)
    AS line (game_id, player_id, team_id, points, rebounds, assists)
JOIN (SELECT DISTINCT game_id, season_id FROM games_union) USING (game_id)
JOIN seasons USING (season_id)
JOIN players ON players.id = player_id
JOIN teams ON teams.id = team_id
GROUP BY ALL
