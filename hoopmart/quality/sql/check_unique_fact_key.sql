-- Composite keys that several fact rows have.
-- uses: fct_player_games
SELECT fact_key, count(*) AS row_count
FROM (SELECT format('{}-{}', game_id, player_id) AS fact_key FROM fct_player_games)
GROUP BY ALL
HAVING count(fact_key) > 1
