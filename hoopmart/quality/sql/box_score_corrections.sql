-- Players whose first line differs between a readable response and the one before it.
-- uses: readable_box_scores, fetched_lines
WITH refetches AS (
    SELECT
        request_id,
        response_id AS later_id,
        lag(response_id) OVER (PARTITION BY request_id ORDER BY fetched_at, response_id)
            AS earlier_id
    FROM readable_box_scores
    QUALIFY earlier_id IS NOT NULL
),
first_lines AS (
    SELECT response_id, player_id, pts, reb, ast
    FROM fetched_lines
    WHERE player_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY response_id, player_id ORDER BY row_no) = 1
)
SELECT
    later_id AS response_id,
    player_id,
    request_id AS game_id,
    CASE
        WHEN earlier.response_id IS NULL THEN 'added'
        WHEN later.response_id IS NULL THEN 'removed'
        WHEN [earlier.pts, earlier.reb, earlier.ast]
            IS DISTINCT FROM [later.pts, later.reb, later.ast] THEN 'changed'
    END AS change_type,
    earlier.pts AS old_pts, later.pts AS new_pts,
    earlier.reb AS old_reb, later.reb AS new_reb,
    earlier.ast AS old_ast, later.ast AS new_ast
FROM (SELECT * FROM refetches JOIN first_lines ON response_id = earlier_id) AS earlier
FULL JOIN (SELECT * FROM refetches JOIN first_lines ON response_id = later_id) AS later
    USING (request_id, later_id, player_id)
WHERE change_type IS NOT NULL
