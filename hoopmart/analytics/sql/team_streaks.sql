-- Each team's longest and final streaks in a season.
-- uses: team_results
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY season_id, team_id ORDER BY game_date, game_id) AS game_no,
        row_number() OVER (PARTITION BY season_id, team_id, won ORDER BY game_date, game_id)
            AS alike
    FROM team_results
),
streaks AS (
    SELECT season_id, team_id, if(won, 1, -1) * count(*) AS streak, max(game_no) AS ends_at
    FROM numbered
    GROUP BY season_id, team_id, won, game_no - alike
)
SELECT
    season_id,
    team_id,
    max(ends_at) AS games,
    greatest(max(streak), 0) AS longest_win,
    greatest(max(-streak), 0) AS longest_loss,
    arg_max(streak, ends_at) AS final_streak
FROM streaks
GROUP BY ALL
