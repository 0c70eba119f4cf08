-- Each fault in a box-score line's arithmetic.
WITH figures AS (
    SELECT
        game_id,
        team_id,
        player_id,
        if(isnan(COLUMNS('^(f(g|g3|t)[ma]|[od]?reb|pts)$')), NULL,
            COLUMNS('^(f(g|g3|t)[ma]|[od]?reb|pts)$'))
    FROM players_fact
),
verdicts AS (
    SELECT
        game_id,
        team_id,
        player_id,
        pts <> 2 * fgm + fg3m + ftm AS points_differ_from_shots,
        reb <> oreb + dreb AS rebounds_differ_from_parts,
        fgm > fga AS more_field_goals_than_tried,
        fg3m > fg3a AS more_threes_than_tried,
        ftm > fta AS more_free_throws_than_tried,
        fg3m > fgm AS more_threes_than_field_goals
    FROM figures
)
SELECT * EXCLUDE (broken)
FROM (UNPIVOT verdicts ON COLUMNS('_(from|than)_') INTO NAME fault VALUE broken)
WHERE broken
