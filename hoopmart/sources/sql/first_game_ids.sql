-- The three numerically smallest game ids.
SELECT
    row_number() OVER (ORDER BY length(game_id), game_id) AS place,
    game_id,
    '00' || game_id AS request_id
FROM (SELECT DISTINCT regexp_extract(game_id, '^0*(\d+)$', 1) AS game_id FROM games)
WHERE game_id <> ''
QUALIFY place <= 3
