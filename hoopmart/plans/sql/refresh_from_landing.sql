-- The player report over the ingested games and box scores.
-- uses: ingest_games AS games, ingest_box_scores AS players_fact, rpt_player_season_stats
SELECT * FROM rpt_player_season_stats
