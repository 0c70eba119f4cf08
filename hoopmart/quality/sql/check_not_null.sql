-- Nulls in each column that must be filled.
-- uses: dim_teams, dim_players, fct_player_games
UNPIVOT (
    SELECT 'games' AS table_name, count(*) - count(COLUMNS(['game_id'])) FROM games
    UNION ALL BY NAME
    SELECT 'players_fact' AS table_name,
        count(*) - count(COLUMNS(['game_id', 'player_id', 'team_id']))
    FROM players_fact
    UNION ALL BY NAME
    SELECT 'teams' AS table_name, count(*) - count(COLUMNS(['id'])) FROM teams
    UNION ALL BY NAME
    SELECT 'players' AS table_name, count(*) - count(COLUMNS(['id'])) FROM players
    UNION ALL BY NAME
    SELECT 'seasons' AS table_name, count(*) - count(COLUMNS(['season_id'])) FROM seasons
    UNION ALL BY NAME
    SELECT 'dim_teams' AS table_name,
        count(*) - count(COLUMNS(['team_id', 'team_name', 'abbreviation']))
    FROM dim_teams
    UNION ALL BY NAME
    SELECT 'dim_players' AS table_name, count(*) - count(COLUMNS(['player_id', 'full_name']))
    FROM dim_players
    UNION ALL BY NAME
    SELECT 'fct_player_games' AS table_name,
        count(*) - count(COLUMNS(['game_id', 'player_id', 'team_id', 'pts']))
    FROM fct_player_games
)
ON COLUMNS(* EXCLUDE (table_name))
INTO NAME column_name VALUE failures
