-- The outcome of each league's page for 2023 to 2025.
-- uses: totals_markup
WITH wanted AS (
    SELECT base, unnest([2023, 2024, 2025])::BIGINT AS season_year
    FROM (
        SELECT DISTINCT regexp_extract(url, '^(.*/[A-Za-z0-9]+_)\d{4}\.html$', 1) AS base
        FROM season_pages
    )
    WHERE base <> ''
),
history AS (
    SELECT
        base || season_year || '.html' AS wanted_url,
        season_year,
        count(fetch_id) AS fetches,
        last(fetch_id ORDER BY fetched_at, fetch_id) FILTER (status = 200) AS latest_id
    FROM wanted
    LEFT JOIN season_pages ON url = base || season_year || '.html'
    GROUP BY ALL
)
SELECT
    wanted_url AS url,
    season_year,
    fetches,
    CASE
        WHEN fetches = 0 THEN 'missing'
        WHEN latest_id IS NULL THEN 'failed'
        WHEN latest_id IN (SELECT fetch_id FROM totals_markup) THEN 'ok'
        ELSE 'no_table'
    END AS outcome
FROM history
