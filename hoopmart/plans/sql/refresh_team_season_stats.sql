-- The team report, rebuilt in full from the merged games.
-- uses: upsert_games AS games, rpt_team_season_stats
SELECT * FROM rpt_team_season_stats
