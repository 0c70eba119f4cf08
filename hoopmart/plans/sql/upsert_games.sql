-- The stored games, with each delivered game that has both sides in place of its stored rows.
-- uses: pivot_game_sides
WITH changes AS (
    SELECT * FROM pivot_game_sides WHERE matchup_ag IS NOT NULL AND matchup_hg IS NOT NULL
)
SELECT *, 'stored' AS origin FROM games ANTI JOIN changes USING (game_id)
UNION ALL
SELECT *, 'feed' FROM changes
