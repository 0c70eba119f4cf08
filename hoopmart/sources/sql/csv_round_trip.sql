-- The box-score lines, unchanged.
SELECT * FROM players_fact
