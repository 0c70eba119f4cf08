-- The current box-score lines of the ingested games.
-- uses: ingest_games, read_box_scores
SELECT * EXCLUDE (response_id)
FROM read_box_scores
WHERE response_id IN (
    SELECT response_id
    FROM box_score_responses
    WHERE game_id IN (SELECT '00' || game_id FROM ingest_games)
)
