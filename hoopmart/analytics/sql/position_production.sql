-- A team's season totals by position group.
-- uses: played_lines, load_lookup_files
WITH records AS (
    SELECT
        row_no,
        max(cell_text) FILTER (column_name = 'position_code') AS code,
        max(cell_text) FILTER (column_name = 'position_group') AS listed_group
    FROM load_lookup_files
    WHERE table_name = 'player_positions'
    GROUP BY row_no
)
SELECT
    season_id,
    team_id,
    if(trim(start_position, ' ') <> '', coalesce(listed_group, 'Other'), 'Bench') AS position_group,
    count(*) AS line_count,
    coalesce(sum(min), 0) AS minutes,
    coalesce(sum(pts), 0) AS points,
    coalesce(sum(reb), 0) AS rebounds,
    coalesce(sum(ast), 0) AS assists
FROM played_lines
LEFT JOIN (SELECT DISTINCT ON (code) * FROM records ORDER BY row_no)
    ON code = upper(trim(start_position, ' '))
GROUP BY ALL
