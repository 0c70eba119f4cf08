-- Unknown codes, with the number of rows that hold them.
-- uses: fct_player_games
SELECT table_name, column_name, observed, count(*) AS row_count
FROM (
    SELECT 'fct_player_games', 'home_away', home_away, ['HOME', 'AWAY'] FROM fct_player_games
    UNION ALL
    SELECT 'games', 'wl_ag', wl_ag, ['W', 'L'] FROM games
    UNION ALL
    SELECT 'games', 'wl_hg', wl_hg, ['W', 'L'] FROM games
    UNION ALL
    SELECT 'players_fact', 'start_position', start_position, ['G', 'F', 'C', ''] FROM players_fact
) AS coded (table_name, column_name, observed, accepted)
WHERE NOT list_contains(accepted, observed)
GROUP BY ALL
