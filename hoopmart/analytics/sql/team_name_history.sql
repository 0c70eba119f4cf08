-- Each unbroken run of a team's daily name.
-- uses: games_union
WITH days AS (
    SELECT
        team_id,
        game_date,
        min(team_name) AS name,
        row_number() OVER (PARTITION BY team_id ORDER BY game_date)
        - row_number() OVER (PARTITION BY team_id, name ORDER BY game_date) AS run
    FROM games_union
    WHERE team_id IS NOT NULL AND team_name IS NOT NULL AND game_date IS NOT NULL
    GROUP BY team_id, game_date
)
SELECT
    team_id,
    row_number() OVER in_order AS version,
    name AS team_name,
    valid_from,
    lead(valid_from) OVER in_order AS valid_to,
    valid_to IS NULL AS is_current
FROM (SELECT team_id, name, min(game_date) AS valid_from FROM days GROUP BY team_id, name, run)
WINDOW in_order AS (PARTITION BY team_id ORDER BY valid_from)
