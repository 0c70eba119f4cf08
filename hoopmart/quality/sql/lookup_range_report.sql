-- Values checked, too low and too high for each hand-kept range.
-- uses: load_lookup_files
WITH rules AS (
    SELECT DISTINCT
        max(cell_text) FILTER (column_name = 'metric') AS metric,
        try_cast(max(cell_text) FILTER (column_name = 'min_value') AS DOUBLE) AS min_value,
        try_cast(max(cell_text) FILTER (column_name = 'max_value') AS DOUBLE) AS max_value
    FROM load_lookup_files
    WHERE table_name = 'stat_ranges'
    GROUP BY row_no
),
figures AS (
    SELECT metric, if(isnan(figure), NULL, figure) AS figure
    FROM players_fact
    UNPIVOT INCLUDE NULLS (
        figure FOR metric IN (
            fgm, fga, fg_pct, fg3m, fg3a, fg3_pct, ftm, fta, ft_pct,
            oreb, dreb, reb, ast, stl, blk, tov, pf, pts, plus_minus
        )
    )
)
SELECT
    rules.*,
    count(figure) AS checked,
    count(*) FILTER (figure < min_value) AS too_low,
    count(*) FILTER (figure > max_value) AS too_high
FROM rules
JOIN figures USING (metric)
GROUP BY ALL
