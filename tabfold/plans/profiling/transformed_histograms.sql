-- Ten bins of every wide column under five transforms.
WITH transformed AS (
    SELECT name, unnest(['plain', 'sqrt', 'sqrt_log', 'log_log', 'exp_exp']) AS variant,
        unnest([x, try(sqrt(x)), try(sqrt(ln(x))), try(ln(ln(x))), try(pow(exp(exp(x)), 4))]) AS y
    FROM {{wide_cells}}
    WHERE split = 'train'
),
points AS (FROM transformed WHERE isfinite(y)),
charts AS (
    SELECT name, variant, min(y) AS range_min, max(y) AS range_max FROM points GROUP BY ALL HAVING min(y) < max(y)
),
counts AS (
    SELECT name, variant, least(floor(((y - range_min) / (range_max - range_min)) * 10), 9) AS bin, count(*) AS n
    FROM points JOIN charts USING (name, variant)
    GROUP BY ALL
)
SELECT name AS column_name, variant, slots.bin, range_min, range_max, coalesce(n, 0) AS occurrences
FROM (SELECT *, unnest(range(10)) AS bin FROM charts) slots
LEFT JOIN counts USING (name, variant, bin)
