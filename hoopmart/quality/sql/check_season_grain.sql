-- Keys that repeat in the player report or in the player season table.
-- uses: fct_player_season, rpt_player_season_stats
SELECT *, count(*) AS row_count
FROM (
    SELECT 'rpt_player_season_stats' AS table_name, season, player_id, team_id
    FROM rpt_player_season_stats
    UNION ALL
    SELECT 'fct_player_season', season_id::VARCHAR, player_id, NULL FROM fct_player_season
)
GROUP BY ALL
HAVING row_count > 1
