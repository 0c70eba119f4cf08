-- The player report, rebuilt in full from the merged games and lines.
-- uses: upsert_games AS games, upsert_box_scores AS players_fact, rpt_player_season_stats
SELECT * FROM rpt_player_season_stats
