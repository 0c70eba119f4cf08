-- The stored team-game rows, with season 2022 taken from the ingested games.
-- uses: games_union, ingest_games AS games, games_union AS reloaded
SELECT * FROM games_union WHERE season_id IS DISTINCT FROM 2022
UNION ALL
SELECT * FROM reloaded WHERE season_id = 2022
