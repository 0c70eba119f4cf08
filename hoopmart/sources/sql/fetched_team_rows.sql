-- The typed team-game rows of every readable game-log response.
-- uses: readable_game_logs
WITH fetched AS (
    SELECT * EXCLUDE (row_set), unnest(row_set) AS cells, generate_subscripts(row_set, 1) AS row_no
    FROM readable_game_logs
),
named AS (
    SELECT
        *,
        map_from_entries(
            [(name, texts[list_position(headers, name)]) FOR name IN list_distinct(headers)]
        ) AS cell
    FROM (SELECT *, cells ->> '$[*]' AS texts FROM fetched)
)
SELECT
    response_id,
    season,
    season_type,
    nullif(regexp_extract(cell['GAME_ID'], '^0*(\d+)$', 1), '') AS game_id,
    try_cast(cell['SEASON_ID'] AS BIGINT) AS season_id,
    try_cast(cell['TEAM_ID'] AS BIGINT) AS team_id,
    cell['TEAM_ABBREVIATION'] AS team_abbreviation,
    cell['TEAM_NAME'] AS team_name,
    try_strptime(left(cell['GAME_DATE'], 10), '%Y-%m-%d')::DATE AS game_date,
    cell['MATCHUP'] AS matchup,
    cell['WL'] AS wl,
    try_cast(cell['MIN'] AS BIGINT) AS min,
    try_cast(cell['PTS'] AS BIGINT) AS pts,
    try_cast(cell['FGM'] AS BIGINT) AS fgm,
    try_cast(cell['FGA'] AS BIGINT) AS fga,
    try_cast(nullif(cell['FG_PCT'], 'NaN') AS DOUBLE) AS fg_pct,
    try_cast(cell['FG3M'] AS BIGINT) AS fg3m,
    try_cast(cell['FG3A'] AS BIGINT) AS fg3a,
    try_cast(nullif(cell['FG3_PCT'], 'NaN') AS DOUBLE) AS fg3_pct,
    try_cast(cell['FTM'] AS BIGINT) AS ftm,
    try_cast(cell['FTA'] AS BIGINT) AS fta,
    try_cast(nullif(cell['FT_PCT'], 'NaN') AS DOUBLE) AS ft_pct,
    try_cast(cell['OREB'] AS BIGINT) AS oreb,
    try_cast(cell['DREB'] AS BIGINT) AS dreb,
    try_cast(cell['REB'] AS BIGINT) AS reb,
    try_cast(cell['AST'] AS BIGINT) AS ast,
    try_cast(cell['STL'] AS BIGINT) AS stl,
    try_cast(cell['BLK'] AS BIGINT) AS blk,
    try_cast(cell['TOV'] AS BIGINT) AS tov,
    try_cast(cell['PF'] AS BIGINT) AS pf,
    try_cast(nullif(cell['PLUS_MINUS'], 'NaN') AS DOUBLE) AS plus_minus
FROM named
