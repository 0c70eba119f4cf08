-- Each model's row count and control total.
-- uses: games_union, int_player_game_stats, dim_players, dim_teams, fct_player_games
-- uses: fct_player_season, rpt_player_season_stats, rpt_team_season_stats
SELECT model, row_count, coalesce(total, 0)::DOUBLE AS control_total
FROM (
    SELECT 'games_union', count(*), sum(points) FROM games_union
    UNION ALL
    SELECT 'int_player_game_stats', count(*), sum(pts) FROM int_player_game_stats
    UNION ALL
    SELECT 'dim_players', count(*), count(DISTINCT player_id) FROM dim_players
    UNION ALL
    SELECT 'dim_teams', count(*), count(DISTINCT team_id) FROM dim_teams
    UNION ALL
    SELECT 'fct_player_games', count(*), sum(pts) FROM fct_player_games
    UNION ALL
    SELECT 'fct_player_season', count(*), sum(games_played) FROM fct_player_season
    UNION ALL
    SELECT 'rpt_player_season_stats', count(*), sum(games_played) FROM rpt_player_season_stats
    UNION ALL
    SELECT 'rpt_team_season_stats', count(*), sum(games_played) FROM rpt_team_season_stats
) AS totals (model, row_count, total)
