-- One row per game and side.
WITH sides AS (
    SELECT
        game_id,
        if(at_home, season_id_hg, season_id_ag) AS season_id,
        if(at_home, team_id_hg, team_id_ag) AS team_id,
        if(at_home, team_name_hg, team_name_ag) AS team_name,
        if(at_home, game_date_hg, game_date_ag) AS game_date,
        if(at_home, 'HOME', 'AWAY') AS home_away,
        if(at_home, pts_hg, pts_ag) AS points,
        if(at_home, reb_hg, reb_ag) AS rebounds,
        if(at_home, ast_hg, ast_ag) AS assists,
        if(at_home, fg_pct_hg, fg_pct_ag) AS fg_pct,
        if(at_home, plus_minus_hg, plus_minus_ag) AS plus_minus
    FROM (SELECT *, unnest([false, true]) AS at_home FROM games)
)
SELECT * REPLACE (
    try_cast(substr(season_id::VARCHAR, 2) AS BIGINT) AS season_id,
    if(isnan(fg_pct), NULL, fg_pct) AS fg_pct,
    if(isnan(plus_minus), NULL, plus_minus) AS plus_minus
)
FROM sides
