-- Each contradiction between the two sides of a stored game.
WITH verdicts AS (
    SELECT
        game_id,
        season_id_hg <> season_id_ag AS seasons_differ,
        game_date_hg <> game_date_ag AS dates_differ,
        team_id_hg = team_id_ag AS same_team,
        (pts_hg <= pts_ag AND (wl_hg = 'W' OR wl_ag = 'L'))
        OR (pts_hg >= pts_ag AND (wl_hg = 'L' OR wl_ag = 'W')) AS result_differs_from_points,
        (NOT isnan(plus_minus_hg) AND plus_minus_hg <> pts_hg - pts_ag)
        OR (NOT isnan(plus_minus_ag) AND plus_minus_ag <> pts_ag - pts_hg)
            AS margin_differs_from_points
    FROM games
)
SELECT game_id, fault
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (game_id)) INTO NAME fault VALUE broken)
WHERE broken
