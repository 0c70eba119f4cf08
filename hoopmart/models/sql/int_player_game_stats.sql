-- Played lines with season, date, side and minutes.
-- uses: played_lines
SELECT game_id, season_id, game_date, player_id, team_id, home_away, pts, reb, ast, min, plus_minus
FROM played_lines
