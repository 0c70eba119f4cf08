-- Games without player lines, and how often their box score was fetched.
WITH lacking AS (
    SELECT regexp_extract(game_id, '^0*(\d+)$', 1) AS game_id FROM games
    EXCEPT
    SELECT regexp_extract(game_id, '^0*(\d+)$', 1) FROM players_fact
)
SELECT
    lacking.game_id,
    '00' || lacking.game_id AS request_id,
    count(response_id) AS attempts,
    timezone('UTC', max(fetched_at))::DATE AS last_attempt
FROM lacking
LEFT JOIN box_score_responses AS response ON response.game_id = '00' || lacking.game_id
WHERE lacking.game_id <> ''
GROUP BY ALL
