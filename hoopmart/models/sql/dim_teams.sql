-- The team list under the dimension's column names.
SELECT * EXCLUDE (nickname) RENAME (id AS team_id, full_name AS team_name) FROM teams
