-- Ids that a master list holds more than once.
SELECT table_name, id, count(*) AS row_count
FROM (
    SELECT 'dim_players' AS table_name, id FROM players
    UNION ALL
    SELECT 'dim_teams', id FROM teams
)
GROUP BY ALL
HAVING count(id) > 1
