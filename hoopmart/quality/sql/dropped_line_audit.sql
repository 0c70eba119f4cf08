-- Lines and points by the first reason that keeps them out of the player report.
-- uses: games_union
SELECT
    CASE
        WHEN pts IS NULL OR isnan(pts) THEN 'did_not_play'
        WHEN NOT EXISTS (FROM games WHERE game_id = line.game_id) THEN 'no_game'
        WHEN NOT EXISTS (FROM games_union WHERE game_id = line.game_id AND team_id = line.team_id)
            THEN 'no_team_row'
        WHEN NOT EXISTS (FROM players WHERE id = line.player_id) THEN 'unknown_player'
        WHEN NOT EXISTS (FROM teams WHERE id = line.team_id) THEN 'unknown_team'
        WHEN NOT EXISTS (
            FROM games_union JOIN seasons USING (season_id) WHERE game_id = line.game_id
        ) THEN 'unknown_season'
        ELSE 'reported'
    END AS outcome,
    count(*) AS line_count,
    coalesce(sum(pts) FILTER (NOT isnan(pts)), 0) AS points
FROM players_fact AS line
GROUP BY outcome
