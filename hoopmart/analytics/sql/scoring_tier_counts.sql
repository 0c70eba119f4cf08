-- Lines, players and share of a team's season per scoring tier.
-- uses: fct_player_games
WITH lines AS (
    SELECT *, count(*) OVER (PARTITION BY season_id, team_id) AS all_lines FROM fct_player_games
),
tiers AS (
    SELECT DISTINCT pts, tier
    FROM fct_player_games
    JOIN scoring_tiers ON pts BETWEEN min_points AND max_points AND tier IS NOT NULL
)
SELECT
    season_id,
    team_id,
    coalesce(tiers.tier, 'untiered') AS tier,
    count(*) AS line_count,
    count(DISTINCT player_id) AS players,
    count(*) / max(all_lines) AS share
FROM lines
LEFT JOIN tiers USING (pts)
GROUP BY ALL
