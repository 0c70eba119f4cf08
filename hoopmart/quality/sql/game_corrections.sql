-- Each stored value that a delivered game with both sides has otherwise.
-- uses: pivot_game_sides
WITH versions AS (
    SELECT 'old' AS version, COLUMNS(*)::VARCHAR FROM games
    UNION ALL
    SELECT 'new', COLUMNS(*)::VARCHAR
    FROM pivot_game_sides
    WHERE matchup_ag IS NOT NULL AND matchup_hg IS NOT NULL
),
cells AS (
    SELECT version, game_id, name,
        if(name ~ '.*(_pct|_minus)_..', regexp_replace(text, '-?nan', 'NaN'), text) AS value
    FROM versions UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS('_[ah]g$')))
)
SELECT DISTINCT
    game_id,
    if(suffix(name, 'hg'), 'HOME', 'AWAY') AS home_away,
    name[:-4] AS column_name,
    earlier.value AS old_value,
    later.value AS new_value
FROM (SELECT * FROM cells WHERE version = 'old') AS earlier
JOIN (SELECT * FROM cells WHERE version = 'new') AS later USING (game_id, name)
WHERE old_value IS DISTINCT FROM new_value
