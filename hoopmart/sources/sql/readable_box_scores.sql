-- The box-score responses whose first result set is a table.
WITH parsed AS (
    SELECT *, if(json_valid(payload), payload, NULL) -> '$.resultSets[0]' AS first_set
    FROM box_score_responses
)
SELECT
    response_id,
    fetched_at,
    game_id AS request_id,
    first_set ->> '$.headers[*]' AS headers,
    first_set -> '$.rowSet[*]' AS row_set
FROM parsed
WHERE json_type(first_set, '$.headers') = 'ARRAY' AND json_type(first_set, '$.rowSet') = 'ARRAY'
