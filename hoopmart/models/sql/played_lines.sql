-- Every column of the played lines, with their team row's season, date and side.
-- uses: games_union
SELECT
    line.* REPLACE (
        if(isnan(line.reb), NULL, line.reb) AS reb,
        if(isnan(line.ast), NULL, line.ast) AS ast,
        if(isnan(line.plus_minus), NULL, line.plus_minus) AS plus_minus,
        CASE WHEN regexp_matches(line.min || ':', '^( *[+-]?(\d+\.?\d*|\.\d+) *:){2}') THEN
            try_cast(split_part(line.min, ':', 1) AS DOUBLE)
            + try_cast(split_part(line.min, ':', 2) AS DOUBLE) / 60
        END AS min
    ),
    side.season_id,
    side.game_date,
    side.home_away
FROM players_fact AS line
JOIN games_union AS side USING (game_id, team_id)
WHERE NOT isnan(line.pts)
