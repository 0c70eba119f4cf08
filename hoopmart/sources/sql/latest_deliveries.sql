-- The latest delivery per valid game id and team, typed.
SELECT * REPLACE (
    regexp_extract(game_id, '^0*(\d+)$', 1) AS game_id,
    epoch_ms(game_date)::DATE AS game_date,
    if(isnan(fg_pct), NULL, fg_pct) AS fg_pct,
    if(isnan(fg3_pct), NULL, fg3_pct) AS fg3_pct,
    if(isnan(ft_pct), NULL, ft_pct) AS ft_pct,
    if(isnan(plus_minus), NULL, plus_minus) AS plus_minus
)
FROM game_log
WHERE regexp_full_match(game_id, '\d+')
QUALIFY row_number() OVER (
    PARTITION BY ltrim(game_id, '0'), team_id ORDER BY received_at DESC, delivery_id DESC
) = 1
