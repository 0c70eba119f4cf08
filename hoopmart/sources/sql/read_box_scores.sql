-- The lines of the latest readable response per requested game.
-- uses: readable_box_scores, fetched_lines
SELECT * EXCLUDE (row_no)
FROM fetched_lines
WHERE response_id IN (
    SELECT last(response_id ORDER BY fetched_at, response_id)
    FROM readable_box_scores
    GROUP BY request_id
)
