-- The record of every two teams that have met.
-- uses: game_results
SELECT
    least(home_team_id, away_team_id) AS team_a,
    greatest(home_team_id, away_team_id) AS team_b,
    count(*) AS games,
    count(*) FILTER (a_won) AS wins_a,
    count(*) FILTER (NOT a_won) AS wins_b,
    avg(if(a_won, 1, -1) * abs(home_points - away_points)) AS avg_margin_a,
    max(game_date) AS last_date,
    last(winner_id ORDER BY game_date, game_id) AS last_winner_id
FROM (SELECT *, winner_id = least(home_team_id, away_team_id) AS a_won FROM game_results)
GROUP BY team_a, team_b
