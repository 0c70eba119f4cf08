-- Each player season beside the one before, the career so far and the season's other players.
-- uses: clean_player_games
WITH totals AS (
    SELECT player_id, season_id, count(*) AS games, sum(pts) AS points, points / games AS avg_points
    FROM clean_player_games
    GROUP BY player_id, season_id
)
SELECT
    player_id,
    season_id,
    games,
    avg_points,
    if(lag(season_id) OVER career = season_id - 1, avg_points - lag(avg_points) OVER career, NULL)
        AS points_change,
    (sum(games) OVER career)::BIGINT AS career_games,
    sum(points) OVER career AS career_points,
    (rank() OVER (peers ORDER BY avg_points) - 1) / count(*) OVER peers AS share_below
FROM totals
WINDOW career AS (PARTITION BY player_id ORDER BY season_id), peers AS (PARTITION BY season_id)
