-- The player season table, rebuilt in full from the corrected lines.
-- uses: upsert_box_scores AS players_fact, fct_player_season
SELECT * FROM fct_player_season
