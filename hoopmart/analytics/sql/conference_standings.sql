-- Each team's record and place in its conference and season.
-- uses: team_results
WITH records AS (
    SELECT
        season_id,
        team_id,
        coalesce(
            (SELECT min(conference) FROM teams_dictionary WHERE team_id = result.team_id), 'Unknown'
        ) AS conference,
        count(*) FILTER (won) AS wins,
        count(*) FILTER (NOT won) AS losses,
        wins / count(*) AS win_pct,
        sum(margin)::BIGINT AS point_diff
    FROM team_results AS result
    GROUP BY season_id, team_id
)
SELECT
    *,
    rank() OVER (PARTITION BY season_id, conference ORDER BY win_pct DESC) AS place,
    (max(wins - losses) OVER (PARTITION BY season_id, conference) - (wins - losses)) / 2
        AS games_behind
FROM records
