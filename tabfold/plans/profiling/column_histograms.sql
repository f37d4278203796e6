-- A coarse and a fine histogram of every continuous wide column.
WITH cells AS (FROM {{wide_cells}} WHERE split = 'train'),
charts AS (
    SELECT name, unnest(['coarse', 'fine']) AS layout, unnest([10, floor(sqrt(count(*)))::INTEGER]) AS bins,
        min(x) AS range_min, max(x) AS range_max
    FROM cells
    GROUP BY name
    HAVING count(DISTINCT x) + (count(x) < count(*))::INTEGER >= 30
),
counts AS (
    SELECT name, layout, least(floor(((x - range_min) / (range_max - range_min)) * bins), bins - 1) AS bin, count(*) AS n
    FROM cells JOIN charts USING (name)
    WHERE x IS NOT NULL
    GROUP BY ALL
)
SELECT name AS column_name, layout, slots.bin, bins, range_min, range_max, coalesce(n, 0) AS occurrences
FROM (SELECT *, unnest(range(bins)) AS bin FROM charts) slots
LEFT JOIN counts USING (name, layout, bin)
