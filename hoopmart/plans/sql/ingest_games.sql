-- The paired games of the default season and season type.
-- uses: backfill_games
SELECT * EXCLUDE (season, season_type)
FROM backfill_games
WHERE season = '2022-23' AND season_type = 'Regular Season'
