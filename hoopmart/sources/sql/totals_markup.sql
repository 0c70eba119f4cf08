-- The markup inside the first totals table of each successful fetch that has one.
WITH visible AS (
    SELECT fetch_id, regexp_replace(html, '<!--.*?-->|<script.*?</script>', '', 'gis') AS page
    FROM season_pages
    WHERE status = 200
)
SELECT
    fetch_id,
    regexp_extract_all(
        page,
        '(?is)<table[^>]*\sid=(?-i:"totals-team"|''totals-team''|totals-team[\s>])(.*?)</table',
        1
    )[1] AS markup
FROM visible
WHERE markup IS NOT NULL
