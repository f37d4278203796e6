-- The values of the columns that have fewer than 30.
WITH counts AS (
    SELECT table_name, column_name, present, x, count(*) AS occurrences
    FROM {{raw_cells}}
    WHERE kind IN ('varchar', 'bigint', 'double')
    GROUP BY table_name, column_name, present, x
    QUALIFY count(*) OVER (PARTITION BY table_name, column_name) < 30
)
SELECT table_name, column_name,
    row_number() OVER (PARTITION BY table_name, column_name ORDER BY occurrences DESC, x, present) AS "position",
    CASE WHEN x IS NULL THEN present END AS text_value, x AS number_value, occurrences
FROM counts
WHERE present IS NOT NULL
