-- The shapes of the lines' clocks.
SELECT
    shape,
    regexp_matches(shape || ':', '^( *[+-]?(9|9\.|9\.9|\.9) *:){2}') AS readable,
    count(*) AS line_count,
    min(clock) AS example
FROM (SELECT min AS clock, regexp_replace(clock, '\d+', '9', 'g') AS shape FROM players_fact)
WHERE clock IS NOT NULL
GROUP BY shape
