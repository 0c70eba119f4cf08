-- Season shooting percentages from summed makes and attempts.
-- uses: played_lines
WITH totals AS (
    SELECT season_id, player_id, sum(COLUMNS(['fgm', 'fga', 'fg3m', 'fg3a', 'ftm', 'fta', 'pts']))
    FROM played_lines
    WHERE season_id IS NOT NULL
        AND player_id IS NOT NULL
        AND NOT isnan(fgm + fga + fg3m + fg3a + ftm + fta)
    GROUP BY ALL
)
SELECT
    season_id,
    player_id,
    fga AS attempts,
    if(fga > 0, fgm / fga, NULL) AS fg_pct,
    if(fg3a > 0, fg3m / fg3a, NULL) AS fg3_pct,
    if(fta > 0, ftm / fta, NULL) AS ft_pct,
    if(fga > 0, (fgm + 0.5 * fg3m) / fga, NULL) AS effective_pct,
    if(fga + 0.44 * fta > 0, pts / (2 * (fga + 0.44 * fta)), NULL) AS true_pct
FROM totals
