-- The current team-game rows of the default season and season type.
-- uses: current_team_rows
SELECT * EXCLUDE (season, season_type)
FROM current_team_rows
WHERE season = '2022-23' AND season_type = 'Regular Season'
