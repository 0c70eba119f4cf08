-- The stored lines, with each game's latest readable box score in place of its lines.
-- uses: readable_box_scores, fetched_lines
WITH latest AS (
    SELECT
        regexp_extract(request_id, '^0*(\d+)$', 1) AS game_key,
        last(response_id ORDER BY fetched_at, response_id) AS response_id
    FROM readable_box_scores
    GROUP BY game_key
    HAVING game_key <> ''
),
changes AS (
    SELECT line.* EXCLUDE (response_id, row_no) REPLACE (game_key AS game_id), response_id
    FROM fetched_lines AS line
    JOIN latest USING (response_id)
)
SELECT *, NULL::BIGINT AS response_id
FROM players_fact AS line
ANTI JOIN changes ON changes.game_id = regexp_extract(line.game_id, '^0*(\d+)$', 1)
UNION ALL
SELECT * FROM changes
