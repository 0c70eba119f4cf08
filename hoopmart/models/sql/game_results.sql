-- One result per decided game that is stored without contradiction.
WITH scores AS (
    SELECT DISTINCT
        game_id,
        try_cast(substr(season_id_hg::VARCHAR, 2) AS BIGINT) AS season_id,
        game_date_hg AS game_date,
        team_id_hg AS home_team_id,
        team_id_ag AS away_team_id,
        pts_hg AS home_points,
        pts_ag AS away_points
    FROM games
)
SELECT *, if(home_points > away_points, home_team_id, away_team_id) AS winner_id
FROM scores
WHERE COLUMNS(*) IS NOT NULL AND home_team_id <> away_team_id AND home_points <> away_points
QUALIFY count(*) OVER (PARTITION BY game_id) = 1
