-- Results by season, side and days of rest.
-- uses: team_results
WITH spaced AS (
    SELECT
        *,
        game_date
        - lag(game_date) OVER (PARTITION BY season_id, team_id ORDER BY game_date, game_id) AS gap
    FROM team_results
)
SELECT
    season_id,
    home_away,
    if(gap IS NULL, NULL, least(greatest(gap - 1, 0), 3)) AS rest_days,
    count(*) AS games,
    count(*) FILTER (won) AS wins,
    avg(points) AS avg_points,
    avg(margin) AS avg_margin
FROM spaced
GROUP BY ALL
