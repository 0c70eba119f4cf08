-- Every cell of every CSV lookup file, with the type of its column.
WITH files AS (
    SELECT
        file_name[:-5] AS table_name,
        regexp_extract_all(ltrim(file_text, chr(65279)), '(?:"[^"]*"|[^"\r\n])+') AS records
    FROM lookup_files
    WHERE suffix(file_name, '.csv')
),
split AS (
    SELECT
        table_name,
        generate_subscripts(records, 1) - 1 AS row_no,
        regexp_extract_all(unnest(records) || ',', '((?:"[^"]*"|[^",])*),', 1) AS written
    FROM files
),
unquoted AS (
    SELECT *, [if(f[1] = '"', replace(f[2:-2], '""', '"'), f) FOR f IN written] AS fields FROM split
),
headers AS (
    SELECT table_name, unnest(fields) AS column_name, generate_subscripts(fields, 1) AS col_no
    FROM unquoted
    WHERE row_no = 0
)
SELECT
    table_name,
    row_no,
    column_name,
    nullif(fields[col_no], '') AS cell_text,
    CASE
        WHEN bool_and(cell_text SIMILAR TO '[+-]?\d+') OVER col THEN 'bigint'
        WHEN bool_and(cell_text SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') OVER col
            THEN 'double'
        WHEN bool_and(lower(cell_text) IN ('true', 'false')) OVER col THEN 'boolean'
        ELSE 'string'
    END AS column_type
FROM unquoted
JOIN headers USING (table_name)
WHERE row_no > 0
WINDOW col AS (PARTITION BY table_name, col_no)
