-- Headers that readable responses lack or add.
-- uses: readable_game_logs, readable_box_scores
WITH feeds AS (
    SELECT 'game_log' AS feed, fetched_at, headers,
        ['SEASON_ID', 'TEAM_NAME', 'GAME_DATE', 'MATCHUP', 'WL', 'TOV'] AS own_headers
    FROM readable_game_logs
    UNION ALL
    SELECT 'box_score', fetched_at, headers,
        ['TEAM_CITY', 'PLAYER_ID', 'PLAYER_NAME', 'NICKNAME', 'START_POSITION', 'COMMENT', 'TO']
    FROM readable_box_scores
),
compared AS (
    SELECT
        *,
        own_headers || [
            'GAME_ID', 'TEAM_ID', 'TEAM_ABBREVIATION', 'MIN', 'PTS', 'FGM', 'FGA', 'FG_PCT', 'FG3M',
            'FG3A', 'FG3_PCT', 'FTM', 'FTA', 'FT_PCT', 'OREB', 'DREB', 'REB', 'AST', 'STL', 'BLK',
            'PF', 'PLUS_MINUS'
        ] AS expected,
        unnest(list_distinct(headers || expected)) AS header
    FROM feeds
)
SELECT
    feed,
    header,
    if(list_contains(expected, header), 'missing', 'extra') AS drift,
    count(*) AS responses,
    timezone('UTC', min(fetched_at))::DATE AS first_seen,
    timezone('UTC', max(fetched_at))::DATE AS last_seen
FROM compared
WHERE list_contains(expected, header) <> list_contains(headers, header)
GROUP BY ALL
