-- The game log, unchanged but for its dates.
SELECT * REPLACE (epoch_ms(game_date)::DATE AS game_date) FROM game_log
