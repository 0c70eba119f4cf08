-- Pace, and points scored and allowed per 100 possessions.
WITH complete AS (
    SELECT
        *,
        fga_ag - oreb_ag + tov_ag + 0.44::DOUBLE * fta_ag AS plays_ag,
        fga_hg - oreb_hg + tov_hg + 0.44::DOUBLE * fta_hg AS plays_hg
    FROM games
    WHERE plays_ag + plays_hg + pts_ag + pts_hg IS NOT NULL
),
sides (code, team_id, scored, allowed, plays, opposing_plays) AS (
    SELECT season_id_ag, team_id_ag, pts_ag, pts_hg, plays_ag, plays_hg FROM complete
    UNION ALL
    SELECT season_id_hg, team_id_hg, pts_hg, pts_ag, plays_hg, plays_ag FROM complete
)
SELECT
    try_cast(substr(code::VARCHAR, 2) AS BIGINT) AS season_id,
    team_id,
    count(*) AS games,
    avg(plays) AS pace,
    if(sum(plays) > 0, 100 * sum(scored) / sum(plays), NULL) AS offense,
    if(sum(opposing_plays) > 0, 100 * sum(allowed) / sum(opposing_plays), NULL) AS defense
FROM sides
WHERE season_id IS NOT NULL AND team_id IS NOT NULL
GROUP BY ALL
