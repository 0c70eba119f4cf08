-- Per-game averages per listed season, team and name.
-- uses: games_union
SELECT
    season_label AS season,
    team_id,
    team_name,
    avg(COLUMNS('^(points|rebounds|assists|fg_pct|plus_minus)$')) AS 'avg_\1',
    count(DISTINCT game_id) AS games_played
FROM games_union
JOIN seasons USING (season_id)
GROUP BY ALL
