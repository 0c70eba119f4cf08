-- The failures of each of the 32 standard checks.
-- uses: check_not_null, check_unique_dimension_keys, check_relationships, check_stat_ranges
-- uses: check_accepted_values, check_unique_fact_key, check_both_sides, check_minutes
-- uses: check_points_reconcile, check_unique_player_game, check_season_grain
WITH fact_checks (rule, column_name, failures) AS (
    SELECT 'relationship', name, (SELECT count(*) FROM check_relationships WHERE column_name = name)
    FROM unnest(['player_id', 'team_id']) AS checked (name)
    UNION ALL
    SELECT 'range', name, (SELECT count(*) FROM check_stat_ranges WHERE column_name = name)
    FROM unnest(['pts', 'min', 'reb', 'ast']) AS checked (name)
    UNION ALL
    SELECT 'accepted_values', 'home_away', count(*) FILTER (column_name = 'home_away')
    FROM check_accepted_values
    UNION ALL
    SELECT 'unique_fact_key', '*', count(*) FROM check_unique_fact_key
    UNION ALL
    SELECT 'both_sides', '*', count(*) FROM check_both_sides
    UNION ALL
    SELECT 'minutes', '*', count(*) FROM check_minutes
    UNION ALL
    SELECT 'points_reconcile', '*', count(*) FROM check_points_reconcile
    UNION ALL
    SELECT 'unique_player_game', '*', count(*) FROM check_unique_player_game
)
SELECT *, failures = 0 AS passed
FROM (
    SELECT table_name, 'not_null' AS rule, column_name, failures FROM check_not_null
    UNION ALL
    SELECT 'fct_player_games', * FROM fact_checks
    UNION ALL
    SELECT name, 'unique', id_column,
        (SELECT count(*) FROM check_unique_dimension_keys WHERE table_name = name)
    FROM (VALUES ('dim_teams', 'team_id'), ('dim_players', 'player_id'))
        AS checked (name, id_column)
    UNION ALL
    SELECT name, 'grain', '*', (SELECT count(*) FROM check_season_grain WHERE table_name = name)
    FROM unnest(['fct_player_season', 'rpt_player_season_stats']) AS checked (name)
)
