-- One wide row per request and game whose distinct rows are on different, known sides.
-- uses: current_team_rows
WITH sides AS (
    SELECT *, contains(matchup, 'vs.') AS at_home
    FROM (SELECT DISTINCT * FROM current_team_rows WHERE game_id IS NOT NULL)
    WINDOW game AS (PARTITION BY season, season_type, game_id)
    QUALIFY count(*) OVER game = count(DISTINCT at_home) OVER game
)
SELECT
    season,
    season_type,
    game_id,
    away.season_id AS season_id_ag, home.season_id AS season_id_hg,
    away.team_id AS team_id_ag, home.team_id AS team_id_hg,
    away.team_abbreviation AS team_abbreviation_ag, home.team_abbreviation AS team_abbreviation_hg,
    away.team_name AS team_name_ag, home.team_name AS team_name_hg,
    away.game_date AS game_date_ag, home.game_date AS game_date_hg,
    away.matchup AS matchup_ag, home.matchup AS matchup_hg,
    away.wl AS wl_ag, home.wl AS wl_hg,
    away.min AS min_ag, home.min AS min_hg,
    away.pts AS pts_ag, home.pts AS pts_hg,
    away.fgm AS fgm_ag, home.fgm AS fgm_hg,
    away.fga AS fga_ag, home.fga AS fga_hg,
    away.fg_pct AS fg_pct_ag, home.fg_pct AS fg_pct_hg,
    away.fg3m AS fg3m_ag, home.fg3m AS fg3m_hg,
    away.fg3a AS fg3a_ag, home.fg3a AS fg3a_hg,
    away.fg3_pct AS fg3_pct_ag, home.fg3_pct AS fg3_pct_hg,
    away.ftm AS ftm_ag, home.ftm AS ftm_hg,
    away.fta AS fta_ag, home.fta AS fta_hg,
    away.ft_pct AS ft_pct_ag, home.ft_pct AS ft_pct_hg,
    away.oreb AS oreb_ag, home.oreb AS oreb_hg,
    away.dreb AS dreb_ag, home.dreb AS dreb_hg,
    away.reb AS reb_ag, home.reb AS reb_hg,
    away.ast AS ast_ag, home.ast AS ast_hg,
    away.stl AS stl_ag, home.stl AS stl_hg,
    away.blk AS blk_ag, home.blk AS blk_hg,
    away.tov AS tov_ag, home.tov AS tov_hg,
    away.pf AS pf_ag, home.pf AS pf_hg,
    away.plus_minus AS plus_minus_ag, home.plus_minus AS plus_minus_hg
FROM (SELECT * FROM sides WHERE NOT at_home) AS away
FULL JOIN (SELECT * FROM sides WHERE at_home) AS home USING (season, season_type, game_id)
