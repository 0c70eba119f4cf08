-- The player list under the dimension's column names.
SELECT * RENAME (id AS player_id) FROM players
