-- The typed player lines of every readable box-score response.
-- uses: readable_box_scores
WITH fetched AS (
    SELECT * EXCLUDE (row_set), unnest(row_set) AS cells, generate_subscripts(row_set, 1) AS row_no
    FROM readable_box_scores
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
    row_no,
    nullif(regexp_extract(cell['GAME_ID'], '^0*(\d+)$', 1), '') AS game_id,
    try_cast(cell['TEAM_ID'] AS BIGINT) AS team_id,
    cell['TEAM_ABBREVIATION'] AS team_abbreviation,
    cell['TEAM_CITY'] AS team_city,
    try_cast(cell['PLAYER_ID'] AS BIGINT) AS player_id,
    cell['PLAYER_NAME'] AS player_name,
    cell['NICKNAME'] AS nickname,
    cell['START_POSITION'] AS start_position,
    cell['COMMENT'] AS remark,
    cell['MIN'] AS min,
    try_cast(nullif(cell['FGM'], 'NaN') AS DOUBLE) AS fgm,
    try_cast(nullif(cell['FGA'], 'NaN') AS DOUBLE) AS fga,
    try_cast(nullif(cell['FG_PCT'], 'NaN') AS DOUBLE) AS fg_pct,
    try_cast(nullif(cell['FG3M'], 'NaN') AS DOUBLE) AS fg3m,
    try_cast(nullif(cell['FG3A'], 'NaN') AS DOUBLE) AS fg3a,
    try_cast(nullif(cell['FG3_PCT'], 'NaN') AS DOUBLE) AS fg3_pct,
    try_cast(nullif(cell['FTM'], 'NaN') AS DOUBLE) AS ftm,
    try_cast(nullif(cell['FTA'], 'NaN') AS DOUBLE) AS fta,
    try_cast(nullif(cell['FT_PCT'], 'NaN') AS DOUBLE) AS ft_pct,
    try_cast(nullif(cell['OREB'], 'NaN') AS DOUBLE) AS oreb,
    try_cast(nullif(cell['DREB'], 'NaN') AS DOUBLE) AS dreb,
    try_cast(nullif(cell['REB'], 'NaN') AS DOUBLE) AS reb,
    try_cast(nullif(cell['AST'], 'NaN') AS DOUBLE) AS ast,
    try_cast(nullif(cell['STL'], 'NaN') AS DOUBLE) AS stl,
    try_cast(nullif(cell['BLK'], 'NaN') AS DOUBLE) AS blk,
    try_cast(nullif(cell['TO'], 'NaN') AS DOUBLE) AS tov,
    try_cast(nullif(cell['PF'], 'NaN') AS DOUBLE) AS pf,
    try_cast(nullif(cell['PTS'], 'NaN') AS DOUBLE) AS pts,
    try_cast(nullif(cell['PLUS_MINUS'], 'NaN') AS DOUBLE) AS plus_minus
FROM named
