-- Played lines with the 30-point flag.
-- uses: int_player_game_stats
SELECT *, (pts >= 30)::BIGINT AS is_30_plus FROM int_player_game_stats
